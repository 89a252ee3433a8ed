"""Corpus jobs over a folder of tables, each a function of a Spark session and that folder.

Each job applies one operator of this package to a whole table and returns one
row per document, vector or conversation; texts and token ids appear as counts
and digests, so results of two runs can be compared.  Tokenizer files come from
the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelflow.llm import byte_bpe, chat_format, collocations, passages, quality, simhash, source_mix, token_counts, token_files, topk_search, toxicity
from labelflow.llm.library_tokens import TokenizerFile
from labelflow.session import scratch_path


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rotating_weights(documents: DataFrame) -> DataFrame:
    """Weights 1, 2, 3 and again 1 for the sources in order of name, a null source last."""
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    return documents.select("source").distinct().select("source", ((rank - 1) % 3 + 1).alias("weight"))


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words a mix by source weights takes of every document, at most three times its size."""
    sizes = _table(spark, tables, "documents").select("doc_id", "source", source_mix.count_words(F.col("text")).alias("size"), source_mix.position(F.col("doc_id"), 1).alias("position"))
    path = scratch_path(spark, "document-sizes")
    sizes.write.parquet(path)
    sizes = spark.read.parquet(path)
    plan = source_mix.plan_mix(sizes, rotating_weights(sizes), max_epochs=3.0)
    taken = sizes.withColumnRenamed("source", "of").join(plan, F.col("of").eqNullSafe(plan["source"]))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * source_mix.repeats(F.col("position"), plan)).alias("taken"))


def similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth embedding, against all others."""
    vectors = _table(spark, tables, "embeddings").select(F.col("vec_id").alias("id"), topk_search.sparse_terms(F.col("embedding"), 256).alias("vector"))
    return topk_search.top_k(vectors.where("id % 50 = 0"), vectors, k=5)


def packed_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token ids of all documents, written to a packed token file and read back."""
    path = scratch_path(spark, "token-file")
    token_files.write_tokens(_table(spark, tables, "documents"), path, TokenizerFile.read(_tokenizer("byte_bpe_50k.json")), end_id=2)
    tokens = token_files.read_tokens(spark, path, as_bytes=True)
    return tokens.select(F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token ids of every document by byte-level BPE, and the text that they decode to."""
    return encoding_digests(_table(spark, tables, "documents"))


def encoding_digests(documents: DataFrame, with_ids: bool = False) -> DataFrame:
    """``doc_id``, number and digest of the token ids, and digest of the decoded text; the ids too if wanted."""
    vocabulary = byte_bpe.load_vocabulary(_tokenizer("byte_bpe_50k.json"))
    ids = byte_bpe.encode(vocabulary, F.col("text"))
    # Both columns in one step: Spark then runs one Python process per task, not two.
    encoded = documents.select("doc_id", ids.alias("token_ids"), byte_bpe.decode(vocabulary, ids).alias("decoded"))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *(["token_ids"] if with_ids else []),
    )


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its group of near duplicates."""
    return simhash.near_duplicate_groups(_table(spark, tables, "documents").select("doc_id", "text"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes or more that occur elsewhere."""
    cut = passages.remove_repeated_passages(_table(spark, tables, "documents").select("doc_id", "text"), length=200)
    return cut.select("doc_id", "passages.n_bytes", "passages.n_removed", "passages.n_spans", F.sha2("passages.kept", 256).alias("kept_sha256"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Conversations formatted for training, and what reading the result back gives."""
    messages = conversations.select("conv_id", "turn", "role", chat_format.text_part(F.col("text")).alias("parts"))
    chats = chat_format.format_chats(messages)
    turns = chat_format.read_turns(F.col("formatted"))
    spoken = chat_format.read_loss(F.col("formatted"), F.col("loss"))
    chats = chats.select("conv_id", "formatted", turns.alias("turns"), spoken.alias("spoken"))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("spoken").cast("long").alias("loss_chars"),
        F.sha2("spoken", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def judged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Plain counts of every document and whether the quality filter keeps it."""
    documents = _table(spark, tables, "documents").select("doc_id", "text")
    model = quality.fit_quality(documents, _table(spark, tables, "labels"))
    return quality.judge_quality(documents, model).select("doc_id", "quality.*")


def counted_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Number of tokens of every document, and whether it exceeds 2,048."""
    documents = _table(spark, tables, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = token_counts.count_tokens(documents, TokenizerFile.read(_tokenizer("word_bpe_49k.json")), scratch_path(spark, "token-counts"), by_word=True)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels; the rest are marked as held out."""
    documents = _table(spark, tables, "documents").select("doc_id", "text")
    held_out = lambda: F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.fit_toxicity(documents, _table(spark, tables, "labels").where(~held_out()))
    scored = toxicity.score_toxicity(documents, model, into="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def collocations_by_language(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    return collocations.find_collocations(_table(spark, tables, "documents").select("lang", "text"), min_count=100, longest=5, limit=2000)
