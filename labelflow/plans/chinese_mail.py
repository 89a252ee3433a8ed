"""Chinese mail jobs: bullet cleaning, fragments, segmentation, the recruitment filter.

Segmentation is dictionary driven (``seg_words``) and stop words come from
``stop_tokens``; both are small fixed-size tables that are broadcast after a
size check.  Texts that are more than one task should segment are dealt out to
smaller tasks by line id.  From there on documents stay partitioned, so segmenting,
regrouping tokens and counting buckets add no exchange of document rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.functions.hashing import DEFAULT_NUM_FEATURES
from labelflow.functions.text import delete_literal, java_split
from labelflow.operators.features import hashing_tf_long
from labelflow.operators.linear import LinearModel, fit_logistic_gd, predict_binary
from labelflow.operators.prepare import decode_labels as decode
from labelflow.operators.text import (
    BULLET_TAB,
    collect_tokens,
    prepare_dictionary,
    prepare_stoplist,
    remove_stopwords_long,
    segment_long,
)
from labelflow.plans import JobOutput
from labelflow.plans.sql_text import java_split as _split, segmented_tokens as _segmented, token_bucket as _bucket, token_lists as _token_lists
from labelflow.plans.mail import ITERATIONS, REG, STEP, descent_sql as _descent, final_weights_sql as _final_weights, mail_lines
from labelflow.sources.tables import read_table

NUM_FEATURES = DEFAULT_NUM_FEATURES
VERDICTS = {1.0: "recruitment"}
DEFAULT_VERDICT = "normal"


def dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return prepare_dictionary(read_table(spark, folder, "seg_words", ["word"]))


def stoplist(spark: SparkSession, folder: str) -> DataFrame:
    return prepare_stoplist(read_table(spark, folder, "stop_tokens", ["token"]))


def strip_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Recruitment mail with every bullet-and-tab pair deleted."""
    lines = mail_lines(spark, folder, "zh", ["spam"], ["line_id", "body"])
    return lines.select("line_id", delete_literal(F.col("body"), BULLET_TAB).alias("text"))


def explode_fragments(spark: SparkSession, folder: str) -> DataFrame:
    """Every space-separated fragment of ordinary Chinese mail as a document."""
    lines = mail_lines(spark, folder, "zh", ["normal"], ["line_id", "body"])
    parts = java_split(F.col("body"), " ")
    return lines.select("line_id", F.posexplode(parts).alias("pos", "fragment")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def segment_words(spark: SparkSession, folder: str) -> DataFrame:
    """Finest-grained dictionary segmentation of every Chinese line."""
    lines = mail_lines(spark, folder, "zh", columns=["line_id", "body"])
    toks = segment_long(lines, "line_id", "body", dictionary(spark, folder))
    return collect_tokens(toks, "line_id")


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Segmented Chinese lines without stop-list tokens."""
    lines = mail_lines(spark, folder, "zh", columns=["line_id", "body"])
    toks = segment_long(lines, "line_id", "body", dictionary(spark, folder))
    return collect_tokens(remove_stopwords_long(toks, stoplist(spark, folder)), "line_id")


def decode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Class names for stand-in predictions: recruitment 1.0, anything else normal."""
    lines = mail_lines(spark, folder, "zh", columns=["line_id", "folder"])
    pred = F.when(F.col("folder") == "spam", F.lit(1.0)).when(F.col("folder") == "normal", F.lit(0.0))
    return decode(lines.select("line_id", pred.alias("prediction")), VERDICTS, DEFAULT_VERDICT)


def prepared_tokens(
    spark: SparkSession, folder: str, lines: DataFrame, id_col: str, text_col: str, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Segment and drop stop words: long tokens ``(id, *keep, ridx, start, neg_len, token)``."""
    toks = segment_long(lines, id_col, text_col, dictionary(spark, folder), keep)
    return remove_stopwords_long(toks, stoplist(spark, folder))


def segment_mail_corpus_job(spark: SparkSession, folder: str) -> JobOutput:
    lines = mail_lines(spark, folder, "zh", columns=["line_id", "folder", "body"])
    text = F.coalesce(F.col("body"), F.lit(""))
    text = F.when(F.col("folder") == "spam", delete_literal(text, BULLET_TAB)).otherwise(text)
    cleaned = lines.select("line_id", "folder", text.alias("text"))
    table = collect_tokens(prepared_tokens(spark, folder, cleaned, "line_id", "text", ("folder",)), "line_id", keep=("folder",))
    return JobOutput(table, {}, {"partition_by": ["folder"]})


def segment_mail_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned, segmented, stop-word-free token table of all Chinese mail."""
    return segment_mail_corpus_job(spark, folder).result


def training_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Recruitment lines (bullets deleted, label 1) and normal fragments (label 0).

    Each fragment of a normal line is its own document, keyed by
    ``(line_id, pos)`` folded into one string id.
    """
    spam = mail_lines(spark, folder, "zh", ["spam"], ["line_id", "body"]).select(
        F.concat(F.col("line_id").cast("string"), F.lit(":s")).alias("doc"),
        delete_literal(F.coalesce(F.col("body"), F.lit("")), BULLET_TAB).alias("text"),
        F.lit(1.0).alias("label"),
    )
    normal = mail_lines(spark, folder, "zh", ["normal"], ["line_id", "body"]).select(
        "line_id", F.posexplode(java_split(F.coalesce(F.col("body"), F.lit("")), " ")).alias("pos", "text")
    ).select(
        F.concat(F.col("line_id").cast("string"), F.lit(":"), F.col("pos").cast("string")).alias("doc"),
        "text",
        F.lit(0.0).alias("label"),
    )
    return spam.unionByName(normal)


def _counts(tokens: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return hashing_tf_long(tokens.select("id", *keep, "token"), NUM_FEATURES, keep)


def train_recruitment_filter(spark: SparkSession, folder: str) -> LinearModel:
    docs = training_documents(spark, folder)
    tokens = prepared_tokens(spark, folder, docs, "doc", "text", ("label",))
    rows = docs.select(F.col("doc").alias("id"), "label")
    return fit_logistic_gd(rows, _counts(tokens, ("label",)), NUM_FEATURES, ITERATIONS, STEP, REG)


def filter_segmented_mail_job(spark: SparkSession, folder: str) -> JobOutput:
    model = train_recruitment_filter(spark, folder)
    inbox = mail_lines(spark, folder, "zh", ["inbox"], ["line_id", "body"]).select(
        "line_id", F.coalesce(F.col("body"), F.lit("")).alias("text")
    )
    tokens = prepared_tokens(spark, folder, inbox, "line_id", "text")
    scored = predict_binary(_counts(tokens), model).select(F.col("id").alias("line_id"), "prediction")
    result = decode(scored, VERDICTS, DEFAULT_VERDICT)
    return JobOutput(result, {"weights": model.weights_frame(spark)}, {"iterations": model.iterations})


def filter_segmented_mail(spark: SparkSession, folder: str) -> DataFrame:
    """Recruitment or normal verdict for every Chinese inbox line."""
    return filter_segmented_mail_job(spark, folder).result


# Reference SQL (DuckDB) for the Chinese mail queries that need no dictionary.
BULLETS_DELETED_SQL = """
SELECT line_id, replace(body, chr(61618) || chr(9), '') AS text
FROM (SELECT DISTINCT line_id, body FROM mail_lines WHERE lang = 'zh' AND folder = 'spam')"""
NORMAL_FRAGMENTS_SQL = f"""
SELECT line_id, CAST(generate_subscripts(f, 1) - 1 AS INTEGER) AS pos, unnest(f) AS fragment
FROM (SELECT line_id, {_split('body', ' ', ' ')} AS f
      FROM (SELECT DISTINCT line_id, body FROM mail_lines WHERE lang = 'zh' AND folder = 'normal'))"""
DECODED_VERDICTS_SQL = """
SELECT line_id, p AS prediction, CASE WHEN p = 1.0 THEN 'recruitment' ELSE 'normal' END AS verdict
FROM (SELECT DISTINCT line_id,
             CASE folder WHEN 'spam' THEN 1.0 WHEN 'normal' THEN 0.0 END::DOUBLE AS p
      FROM mail_lines WHERE lang = 'zh')"""

_CHINESE_TEXT = "SELECT DISTINCT line_id, body AS text FROM mail_lines WHERE lang = 'zh'"
SEGMENTED_CHINESE_MAIL_SQL = _token_lists(_CHINESE_TEXT, _segmented(_CHINESE_TEXT, False))
STOPWORD_FREE_CHINESE_MAIL_SQL = _token_lists(_CHINESE_TEXT, _segmented(_CHINESE_TEXT, True))
_CLEANED_CHINESE_TEXT = """
    SELECT DISTINCT line_id, folder,
           CASE WHEN folder = 'spam' THEN replace(coalesce(body, ''), chr(61618) || chr(9), '')
                ELSE coalesce(body, '') END AS text
    FROM mail_lines WHERE lang = 'zh'"""
CHINESE_TOKEN_TABLE_SQL = f"""
SELECT d.line_id, d.folder, l.tokens
FROM ({_CLEANED_CHINESE_TEXT}) d
JOIN ({_token_lists(_CLEANED_CHINESE_TEXT, _segmented(_CLEANED_CHINESE_TEXT, True))}) l USING (line_id)"""

# The recruitment filter in SQL: recruitment lines (bullets deleted, label 1)
# and every space fragment of normal lines (label 0) as documents, segmented
# without stop words, hashed, and trained by the same logistic descent.
_TRAINING_TEXT = f"""
    SELECT CAST(line_id AS VARCHAR) || ':s' AS line_id, 1.0 AS y,
           replace(coalesce(body, ''), chr(61618) || chr(9), '') AS text
    FROM (SELECT DISTINCT line_id, body FROM mail_lines WHERE lang = 'zh' AND folder = 'spam')
    UNION ALL
    SELECT CAST(line_id AS VARCHAR) || ':' || CAST(generate_subscripts(f, 1) - 1 AS VARCHAR), 0.0, unnest(f)
    FROM (SELECT line_id, {_split("coalesce(body, '')", ' ', ' ')} AS f
          FROM (SELECT DISTINCT line_id, body FROM mail_lines WHERE lang = 'zh' AND folder = 'normal'))"""
_TRAINING_COUNTS = f"""
    SELECT t.line_id, d.y, {_bucket('t.tok')} AS bucket, count(*)::DOUBLE AS v
    FROM ({_segmented(f"SELECT line_id, text FROM ({_TRAINING_TEXT})", True)}) t
    JOIN ({_TRAINING_TEXT}) d USING (line_id)
    GROUP BY ALL"""
_INBOX_TEXT = "SELECT DISTINCT line_id, coalesce(body, '') AS text FROM mail_lines WHERE lang = 'zh' AND folder = 'inbox'"
RECRUITMENT_VERDICTS_SQL = f"""
WITH w AS ({_final_weights(_descent(f"SELECT line_id FROM ({_TRAINING_TEXT})", _TRAINING_COUNTS))}),
c AS (SELECT line_id, {_bucket('tok')} AS bucket, count(*)::DOUBLE AS v
      FROM ({_segmented(_INBOX_TEXT, True)}) GROUP BY ALL),
m AS (SELECT c.line_id, sum(c.v * w.weight) AS margin FROM c JOIN w USING (bucket) GROUP BY c.line_id),
p AS (SELECT d.line_id, CASE WHEN 1.0 / (1.0 + exp(-coalesce(m.margin, 0.0))) > 0.5 THEN 1.0 ELSE 0.0 END AS prediction
      FROM ({_INBOX_TEXT}) d LEFT JOIN m USING (line_id))
SELECT line_id, prediction, CASE WHEN prediction = 1.0 THEN 'recruitment' ELSE 'normal' END AS verdict FROM p"""
