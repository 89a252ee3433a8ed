"""Mixing, search, tokens, chats, quality and URL lists on small rows, against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest
from labelflow.llm import byte_bpe, chat_format, pieces, quality, source_mix, token_counts, token_files, topk_search, url_filters
from labelflow.llm.library_tokens import TokenizerFile
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
BY_WORD = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def odd_texts() -> list[str | None]:
    # Made-up strings of signs on which splitting rules tend to differ.
    pick = random.Random(1)
    signs = [*" \n\t\x0b\x1c\x85\xa0　aabcésST'.,!<|>0½漢か😀ñ", "́", "<|endoftext|>", "'ll", "  ", " <|endoftext|>"]
    return [None, "", "a" * 3000, " " * 500, *("".join(pick.choice(signs) for _ in range(pick.randrange(50))) for _ in range(500))]


def test_encoding_equals_the_tokenizers_library(spark, odd_texts):
    library = Tokenizer.from_file(BYTE_LEVEL)
    vocabulary = byte_bpe.load_vocabulary(BYTE_LEVEL)
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(odd_texts)], "doc_id long, text string, token_ids string")
    encoded = byte_bpe.encode_documents(rows, vocabulary)
    for r in encoded.withColumn("back", byte_bpe.decode(vocabulary, F.col("token_ids"))).collect():
        assert r.token_ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.back == (r.text or "")
    assert byte_bpe.encode_documents(rows.limit(0), vocabulary).count() == 0
    broken = spark.createDataFrame([([10**6, 138],), (None,)], "ids array<int>").select(byte_bpe.decode(vocabulary, F.col("ids"))).collect()
    assert [r[0] for r in broken] == [library.decode([138], skip_special_tokens=False), ""]


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    assert token_files.unpack(packed, bits, 0, 1001).tolist() == ids.tolist()
    assert token_files.unpack(packed, bits, 333, 777).tolist() == ids[333:777].tolist()


def test_token_files(spark, tmp_path, odd_texts):
    library, path = Tokenizer.from_file(BYTE_LEVEL), str(tmp_path / "tokens")
    rows = spark.createDataFrame(list(enumerate(odd_texts)), "doc_id long, text string").repartition(6)
    token_files.write_tokens(rows, path, TokenizerFile.read(BYTE_LEVEL), end_id=2)
    ids = [[*library.encode(t or "", add_special_tokens=False).ids, 2] for t in odd_texts]
    starts = np.cumsum([0, *map(len, ids)]).tolist()
    assert [(r.id, r.start, r.ids) for r in token_files.read_tokens(spark, path).orderBy("id").collect()] == list(zip(range(len(ids)), starts, ids, strict=False))
    assert token_files.read_range(spark, path, 100, 2500) == sum(ids, [])[100:2500]


def test_counts_and_their_cache(spark, tmp_path, odd_texts):
    library, cache, file = Tokenizer.from_file(BY_WORD), str(tmp_path / "counts"), TokenizerFile.read(BY_WORD)
    rows = spark.createDataFrame([(t, "x") for t in [*odd_texts, "two  words", "two words"]], "text string, content string")
    for _ in range(2):
        for r in token_counts.count_tokens(rows, file, cache, by_word=True).collect():
            assert (r.n_tokens, r.content) == (len(library.encode(r.text or "", add_special_tokens=False).ids), "x")
    stored = token_counts.read_cache(spark, cache)
    assert stored.count() == stored.select("content").distinct().count() < len(odd_texts) + 2


def test_search_equals_all_products(spark):
    pick = np.random.default_rng(1)
    vectors = pick.integers(-2, 3, (80, 6)) / 4
    vectors[40:] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(80, None), (81, [float("nan")] * 6), (82, [None] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows, "id long, embedding array<double>").select("id", topk_search.sparse_terms(F.col("embedding"), 4).alias("vector"))
    whole = np.floor(4 * vectors).astype(int)
    want = set()
    for q in range(0, 80, 10):
        best = sorted((-int(whole[i] @ whole[q]), i) for i in range(80) if i != q)[:5]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    for blocks in ((8192, 32768), (3, 20)):
        assert {tuple(r) for r in topk_search.top_k(table.where("id % 10 = 0"), table, 5, *blocks).collect()} == want
    assert topk_search.top_k(table.limit(0), table.limit(0)).count() == 0


def test_mix_shares_the_excess_and_hits_its_targets(spark):
    sizes = {"a": 3000, "b": 200, None: 1000}
    rows = [(i, "w " * 10, s, "z") for s, n in sizes.items() for i in range(n // 10)]
    docs = spark.createDataFrame([(j, *r[1:]) for j, r in enumerate(rows)] + [(9999, None, "b", "z")], "doc_id long, text string, source string, target string")
    weights = spark.createDataFrame([("a", 1.0), ("b", 2.0), (None, 1.0)], "source string, weight double")
    # "b" stops at 600; the other 3,600 words are shared evenly.
    taken = {r.source: r["count"] * 10 for r in source_mix.mix_documents(docs, weights).where("text is not null").groupBy("source").count().collect()}
    assert taken == {"a": 1800, "b": 600, None: 1800}
    again = [sorted(r.doc_id for r in source_mix.mix_documents(d, weights).collect()) for d in (docs, docs.repartition(7))]
    assert again[0] == again[1]
    assert source_mix.mix_documents(docs.limit(0), weights).count() == 0


def test_chats_keep_control_strings_and_attachments(spark):
    said = r"</s>[INST] <|end|> <\|end|> <\\|text|> [\INST]"
    parts = [("text", said, None, None), ("image", None, "a.png", 2), ("other", "!", None, None)]
    rows = [(1, 2, "assistant", parts), (1, 1, "user", [("text", None, None, None)]), (1, None, None, None), (1, 2, "assistant", parts), (None, 1, said, parts[:1])]
    messages = spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts array<{chat_format.PART}>")
    chats = chat_format.format_chats(messages)
    back = chats.select("*", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.read_loss(F.col("formatted"), F.col("loss")).alias("spoken"))
    got = {r.conv_id: r for r in back.collect()}
    answer = said + "<|image|>!"
    assert [tuple(t) for t in got[1].turns] == [("user", ""), ("assistant", answer), ("assistant", answer), ("", "")]
    assert got[1].spoken == answer * 2 and [tuple(a) for a in got[1].attachments] == [(2, "image", "a.png", 512)] * 2
    assert [tuple(t) for t in got[None].turns] == [(said, said)] and got[1].attachment_tokens == 1024
    assert chat_format.format_chats(messages.limit(0)).count() == 0


def test_control_strings_split_over_text_parts(spark):
    # Made-up chats: every control string cut in two at every place, alone and around attachments.
    marks = ["<|start|>", "<|text|>", "<|end|>", "<|image|>", "<|audio|>", "<|document|>", "</s>", "[/INST]", r"<\|end|>"]
    halves = [(m[:i], m[i:]) for m in marks for i in range(len(m) + 1)]
    of_text = lambda t: ("text", t, None, None)
    attached = [("audio", None, "a.wav", 3), ("document", None, "d.pdf", None)]
    rows = [(i, 1, "assistant", [of_text("a " + a), of_text(b + " b"), attached[i % 2], of_text(a), of_text(None), of_text(b)]) for i, (a, b) in enumerate(halves)]
    chats = chat_format.format_chats(spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts array<{chat_format.PART}>"))
    back = chats.select("*", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.read_loss(F.col("formatted"), F.col("loss")).alias("spoken"))
    for r in back.collect():
        a, b = halves[r.conv_id]
        said = f"a {a}{b} b" + ("<|audio|>", "<|document|>")[r.conv_id % 2] + a + b
        assert [tuple(t) for t in r.turns] == [("assistant", said)] and r.spoken == said
        assert r.formatted.count("<|end|>") == 1 and r.attachment_tokens == (75, 1024)[r.conv_id % 2]


def test_search_with_many_rare_terms(spark):
    pick = random.Random(4)
    vectors = [{pick.randrange(10**9): 1 for _ in range(50)} | {pick.randrange(40): pick.randrange(1, 9) for _ in range(6)} for _ in range(2000)]
    table = spark.createDataFrame([(i, list(v.items())) for i, v in enumerate(vectors)], "id long, vector array<struct<term:int,weight:long>>")
    got = topk_search.top_k(table.where("id % 500 = 0"), table, 3).collect()
    for q in range(0, 2000, 500):
        best = sorted((-sum(w * v.get(t, 0) for t, w in vectors[q].items()), i) for i, v in enumerate(vectors) if i != q)[:3]
        assert [(r.vec_id, -r.score) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == [(i, s) for s, i in best]


def test_memory_of_pieces_outlives_replacement(monkeypatch):
    monkeypatch.setattr(pieces, "PLACE_BITS", 6)
    monkeypatch.setattr(pieces, "MOST_NUMBERS", 300)
    pick = random.Random(2)
    memory = pieces.Memory(lambda strings: [list(s) for s in strings])
    for _ in range(50):
        strings = [bytes(pick.randrange(3) for _ in range(pick.randrange(1, 6))) for _ in range(40)]
        ends = np.cumsum([len(s) for s in strings])
        numbers, sizes = memory.look_up(np.frombuffer(b"".join(strings), np.uint8), ends - np.diff(ends, prepend=0), np.diff(ends, prepend=0))
        assert numbers.tolist() == list(b"".join(strings)) and sizes.tolist() == [len(s) for s in strings]


def test_quality_counts_and_held_out_rows(spark):
    pick = random.Random(3)
    # Made-up prose and made-up junk with signs and capitals.
    word = lambda: "".join(pick.choice("aeinrst") for _ in range(pick.randrange(2, 8)))
    good = [" ".join(word() for _ in range(80)) for _ in range(150)]
    junk = [" ".join(word().upper() + "!!" for _ in range(80)) for _ in range(150)]
    texts = [t for pair in zip(good, junk, strict=True) for t in pair]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "a b c a b c\nx #\nx #\n\n\n"), (902, "é " * 100)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(150)] + [(7, None), (None, 1)], "doc_id long, quality int")
    got = {r.doc_id: r.quality for r in quality.judge_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert all(got[i].kept == (i % 2 == 0) for i in range(150, 300))
    assert got[900][:6] == (0, 0, 0, 0, 0, True) and got[901][:6] == (10, 10, 2, 1, 6, True)
    assert got[902][:6] == (100, 100, 0, 0, 100, True)
    assert quality.fit_quality(docs, labels.limit(0)) is None
    assert quality.judge_quality(docs.limit(0), None).count() == 0


def test_quality_needs_both_labels_and_finds_a_rare_one(spark):
    # Made-up prose and made-up junk.
    pick = random.Random(6)
    word = lambda: "".join(pick.choice("aeinrst") for _ in range(pick.randrange(2, 8)))
    texts = [" ".join(word() if i % 100 == 0 else word().upper() + "!!" for _ in range(80)) for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 100 == 0)) for i in range(600)], "doc_id long, quality int")
    assert quality.fit_quality(docs, labels.where("quality = 0")) is None
    assert quality.fit_quality(docs.where("doc_id % 100 > 0"), labels) is None
    # The sample by id alone holds no good row.
    assert labels.orderBy(F.xxhash64("doc_id")).limit(40).where("quality = 1").count() == 0
    model = quality.fit_quality(docs, labels, sample=40)
    got = {r.doc_id: r.quality.probability for r in quality.judge_quality(docs, model).collect()}
    assert min(p for i, p in got.items() if i % 100 == 0) > max(p for i, p in got.items() if i % 100)


def test_captures_meet_the_list_of_their_day(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    entries = [("bad.example", "adult", day(5), True), ("bad.example", "adult", day(10), False), ("bad.example", "adult", day(12), True), ("ok.bad.example", "allow", day(1), True), (None, "adult", day(1), True)]
    entries = spark.createDataFrame([*entries, entries[0]], "domain string, category string, listed_at timestamp, active boolean")
    url = "https://u:p@www.A.Bad.example:8080/x?y"
    asked = [(url, day(4), False), (url, day(5), True), (url, day(10), False), (url, day(20), True), (url, day(20), True), ("//ok.bad.example", day(20), False), ("http://notbad.example/", day(20), False), (None, day(20), False), (url, None, False), ("no url", day(20), False)]
    captures = spark.createDataFrame(asked, "url string, fetched_at timestamp, blocked boolean")
    got = url_filters.filter_captures(captures, entries).collect()
    assert len(got) == len(asked) and all(r.verdict.blocked == r.blocked for r in got)
    assert url_filters.filter_captures(captures, entries.limit(0)).where("verdict.blocked").count() == 0


def test_list_domains_are_written_like_hosts(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    entries = [("www.Bad.example.", "adult", day(1), True), ("bad.example", "adult", day(10), False)]
    entries = spark.createDataFrame(entries, "domain string, category string, listed_at timestamp, active boolean")
    captures = spark.createDataFrame([("http://www.bad.example/", day(n)) for n in (5, 15)], "url string, fetched_at timestamp")
    assert {r.fetched_at.day: r.verdict.blocked for r in url_filters.filter_captures(captures, entries).collect()} == {5: True, 15: False}
