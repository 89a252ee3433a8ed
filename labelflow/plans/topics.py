"""News topic jobs: TF-IDF features and naive Bayes on 'category,text' lines.

Lines are deduplicated by line id (one shuffle that also leaves them
partitioned by line id), split 80/20 by a hash of the line id, tokenized by
lower-casing and splitting at white space, hashed into 25000 buckets and
weighted by the IDF of the training side.  Per-document steps then run
inside the line-id partitions; only per-bucket sums are exchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.functions.hashing import DEFAULT_NUM_FEATURES, side_of, split_unit
from labelflow.functions.text import java_split
from labelflow.operators.features import apply_idf, fit_idf, hashing_tf, to_arrays
from labelflow.operators.metrics import accuracy_by, confusion_counts
from labelflow.operators.naive_bayes import NaiveBayesModel, fit_naive_bayes, load_naive_bayes, predict_naive_bayes, save_naive_bayes
from labelflow.operators.text import tokenize
from labelflow.plans import JobOutput
from labelflow.plans.sql_text import WHITESPACE_CLASS as _WS, finite as _finite, java_split as _split, split_unit as _unit, token_bucket as _bucket
from labelflow.session import materialize, scratch_path
from labelflow.sources.parsers import parse_topic_lines
from labelflow.sources.tables import once_per_key, read_table

SEED = 11
TRAIN_SHARE = 0.8
NUM_FEATURES = DEFAULT_NUM_FEATURES


def news_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, line`` of the news lines, each id once."""
    return once_per_key(read_table(spark, folder, "topic_lines", ["line_id", "line"]))


def load_topic_corpus_job(spark: SparkSession, folder: str) -> JobOutput:
    """Numeric label and text per line; bad categories are quarantined."""
    valid, rejected = parse_topic_lines(news_lines(spark, folder))
    return JobOutput(valid, {"quarantine": rejected})


def load_topic_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, label, text`` of the lines with a numeric category."""
    return load_topic_corpus_job(spark, folder).result


def split_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Train or test side of every news line, 80/20 keyed by line id, seed 11."""
    side = side_of(split_unit(F.col("line_id"), SEED), [TRAIN_SHARE, 1 - TRAIN_SHARE], ["train", "test"])
    return news_lines(spark, folder).select("line_id", side.alias("side"))


def tokenize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased white-space tokens of the text field of every line."""
    fields = java_split(F.col("line"), ",")
    texts = news_lines(spark, folder).select("line_id", F.get(fields, 1).alias("text")).where(F.col("text").isNotNull())
    return tokenize(texts, "text").select("line_id", "tokens")


def _with_side(docs: DataFrame) -> DataFrame:
    side = side_of(split_unit(F.col("line_id"), SEED), [TRAIN_SHARE, 1 - TRAIN_SHARE], ["train", "test"])
    return docs.withColumn("side", side)


def term_counts(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Long term counts ``(id, *keep, bucket, value)`` of the documents' text."""
    return hashing_tf(tokenize(docs, "text").select("line_id", *keep, "tokens"), "line_id", "tokens", NUM_FEATURES, keep)


def to_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Training examples: numeric label and hashed term counts per line."""
    docs = load_topic_corpus(spark, folder)
    return to_arrays(term_counts(docs, ("label",)), "line_id", "buckets", "counts", keep=("label",))


class TopicFeatures:
    """Documents with sides, their TF-IDF weights and the IDF table.

    Documents are checkpointed once, partitioned by line id; their label and
    side ride along in every per-document group-by, so counting, weighting,
    fitting and scoring need no join back to the documents.  ``docs`` has
    ``line_id, label, text``; a line id may be any value that names one line.
    """

    def __init__(self, docs: DataFrame):
        self.docs = materialize(_with_side(docs).select("line_id", "label", "side", "text"), partition_by="line_id")
        counts = term_counts(self.docs, ("label", "side"))
        self.num_train = self.docs.where(F.col("side") == "train").count()
        self.idf = materialize(fit_idf(counts.where(F.col("side") == "train"), self.num_train))
        self.weights = apply_idf(counts, self.idf, self.num_train)

    def rows(self, side: str) -> DataFrame:
        return self.docs.where(F.col("side") == side).select(F.col("line_id").alias("id"), "label")

    def long(self, side: str) -> DataFrame:
        """Weighted long rows of one side: ``id, label, side, bucket, tf, value``."""
        return self.weights.where(F.col("side") == side)


def fit_topic_model(feats: TopicFeatures) -> NaiveBayesModel:
    """Naive Bayes with smoothing 1 over the TF-IDF weights of the training side."""
    return fit_naive_bayes(feats.rows("train"), feats.long("train"), NUM_FEATURES, 1.0)


def score_topics(feats: TopicFeatures, model: NaiveBayesModel) -> DataFrame:
    """``line_id, label, prediction`` of the test side."""
    pred = predict_naive_bayes(feats.long("test"), model, keys=("id", "label"))
    return pred.select(F.col("id").alias("line_id"), "label", "prediction")


def fit_idf_table(spark: SparkSession, folder: str) -> DataFrame:
    """IDF per bucket from the training side, with the document count."""
    return TopicFeatures(load_topic_corpus(spark, folder)).idf


def apply_idf_table(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, bucket, tf, weight`` for every document, test included."""
    feats = TopicFeatures(load_topic_corpus(spark, folder))
    return feats.weights.where(F.col("bucket").isNotNull()).select(
        F.col("id").alias("line_id"), "bucket", "tf", F.col("value").alias("weight")
    )


def tfidf_features_job(spark: SparkSession, folder: str) -> JobOutput:
    loaded = load_topic_corpus_job(spark, folder)
    feats = TopicFeatures(loaded.result)
    table = to_arrays(feats.weights, "line_id", "buckets", "weights", keep=("label", "side"))
    return JobOutput(table, {**loaded.tables, "idf": feats.idf})


def tfidf_features(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-corpus TF-IDF table with label and split side per line."""
    return tfidf_features_job(spark, folder).result


def classify_topics_job(spark: SparkSession, folder: str) -> JobOutput:
    loaded = load_topic_corpus_job(spark, folder)
    feats = TopicFeatures(loaded.result)
    scored = score_topics(feats, fit_topic_model(feats))
    return JobOutput(scored, {**loaded.tables, "idf": feats.idf, "per_topic": accuracy_by(scored, "label")})


def classify_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out topic predictions of TF-IDF naive Bayes."""
    return classify_topics_job(spark, folder).result


def topic_confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out lines per (true topic, predicted topic)."""
    return confusion_counts(classify_topics(spark, folder))


def evaluate_topic_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Per-topic held-out accuracy."""
    return accuracy_by(classify_topics(spark, folder), "label")


def save_topic_model(model: NaiveBayesModel, idf: DataFrame, num_docs: int, path: str) -> None:
    """Write the model's theta and IDF tables and its parameters under ``path``."""
    save_naive_bayes(model, path, num_docs=int(num_docs))
    idf.write.mode("overwrite").parquet(f"{path}/idf")


def load_topic_model(spark: SparkSession, path: str) -> tuple[NaiveBayesModel, DataFrame, int]:
    """Read back what :func:`save_topic_model` wrote."""
    model, params = load_naive_bayes(spark, path)
    return model, spark.read.parquet(f"{path}/idf"), params["num_docs"]


def save_and_load_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, store, reload, then score the test lines with the reloaded model."""
    feats = TopicFeatures(load_topic_corpus(spark, folder))
    model = fit_topic_model(feats)
    path = scratch_path(spark, "topic-model")
    save_topic_model(model, feats.idf, feats.num_train, path)
    loaded, idf, m = load_topic_model(spark, path)
    counts = term_counts(feats.docs.where(F.col("side") == "test"))
    weighted = apply_idf(counts, idf, m)
    pred = predict_naive_bayes(weighted, loaded)
    return pred.select(F.col("id").alias("line_id"), "prediction")


# Reference SQL (DuckDB) for the topic queries that need no hashing.
_TOPIC_FIELDS = f"""
    SELECT line_id, {_split('line', ',', ',')} AS f FROM (SELECT DISTINCT line_id, line FROM topic_lines)"""
TOPIC_CORPUS_SQL = f"""
SELECT line_id, {_finite('f[1]')} AS label, f[2] AS text
FROM ({_TOPIC_FIELDS}) WHERE len(f) >= 2 AND {_finite('f[1]')} IS NOT NULL"""
TOPIC_TOKENS_SQL = f"""
SELECT line_id, {_split('lower(f[2])', _WS)} AS tokens FROM ({_TOPIC_FIELDS}) WHERE len(f) >= 2"""
TOPIC_SIDES_SQL = f"""
SELECT DISTINCT line_id, CASE WHEN {_unit('line_id')} < 0.8 THEN 'train' ELSE 'test' END AS side FROM topic_lines"""

_TOPIC_DOCS = f"""
    SELECT line_id, {_finite('f[1]')} AS label, f[2] AS text,
           CASE WHEN {_unit('line_id')} < 0.8 THEN 'train' ELSE 'test' END AS side
    FROM ({_TOPIC_FIELDS}) WHERE len(f) >= 2 AND {_finite('f[1]')} IS NOT NULL"""
_TOPIC_COUNTS = f"""
    SELECT line_id, label, side, bucket, count(*)::DOUBLE AS tf FROM (
        SELECT line_id, label, side, {_bucket('tok')} AS bucket
        FROM (SELECT line_id, label, side, unnest({_split('lower(text)', _WS)}) AS tok FROM ({_TOPIC_DOCS})))
    GROUP BY ALL"""
_TOPIC_TRAIN_DOCS = f"SELECT count(*) AS m FROM ({_TOPIC_DOCS}) WHERE side = 'train'"
TOPIC_IDF_SQL = f"""
SELECT bucket, count(*) AS doc_freq, ln((any_value(m) + 1.0) / (count(*) + 1.0)) AS idf, any_value(m) AS docs
FROM ({_TOPIC_COUNTS}) CROSS JOIN ({_TOPIC_TRAIN_DOCS})
WHERE side = 'train' GROUP BY bucket"""
_TOPIC_WEIGHTS = f"""
    SELECT c.line_id, c.label, c.side, c.bucket, c.tf, c.tf * coalesce(i.idf, ln(m.m + 1.0)) AS weight
    FROM ({_TOPIC_COUNTS}) c LEFT JOIN ({TOPIC_IDF_SQL}) i USING (bucket) CROSS JOIN ({_TOPIC_TRAIN_DOCS}) m"""
TOPIC_WEIGHTS_SQL = f"SELECT line_id, bucket, tf, weight FROM ({_TOPIC_WEIGHTS})"
TOPIC_EXAMPLES_SQL = f"""
SELECT d.line_id, d.label,
       coalesce(list(c.bucket ORDER BY c.bucket) FILTER (WHERE c.bucket IS NOT NULL), []::INTEGER[]) AS buckets,
       coalesce(list(c.tf ORDER BY c.bucket) FILTER (WHERE c.bucket IS NOT NULL), []::DOUBLE[]) AS counts
FROM ({_TOPIC_DOCS}) d LEFT JOIN ({_TOPIC_COUNTS}) c USING (line_id) GROUP BY d.line_id, d.label"""
TFIDF_TABLE_SQL = f"""
SELECT d.line_id, d.label, d.side,
       coalesce(list(w.bucket ORDER BY w.bucket) FILTER (WHERE w.bucket IS NOT NULL), []::INTEGER[]) AS buckets,
       coalesce(list(w.weight ORDER BY w.bucket) FILTER (WHERE w.bucket IS NOT NULL), []::DOUBLE[]) AS weights
FROM ({_TOPIC_DOCS}) d LEFT JOIN ({_TOPIC_WEIGHTS}) w USING (line_id) GROUP BY d.line_id, d.label, d.side"""
# Naive Bayes with smoothing 1 over 25000 buckets on the training weights;
# score = prior + Σ x·log_theta, unseen (class, bucket) pairs at ln(1/(S_c + 25000)).
TOPIC_PREDICTIONS_SQL = f"""
WITH docs AS ({_TOPIC_DOCS}),
w AS ({_TOPIC_WEIGHTS}),
tr AS (SELECT * FROM docs WHERE side = 'train'),
tot AS (SELECT count(*) AS n, count(DISTINCT label) AS k FROM tr),
cls AS (SELECT label, count(*) AS n_c FROM tr GROUP BY label),
s AS (SELECT label, bucket, sum(weight) AS s FROM w WHERE side = 'train' GROUP BY label, bucket),
st AS (SELECT cls.label, coalesce(sum(s.s), 0.0) AS s_c FROM cls LEFT JOIN s USING (label) GROUP BY cls.label),
model AS (SELECT cls.label, ln((cls.n_c + 1.0) / (tot.n + tot.k)) AS prior, ln(1.0 / (st.s_c + 25000.0)) AS unseen
          FROM cls JOIN st USING (label) CROSS JOIN tot),
theta AS (SELECT s.label AS c, s.bucket, ln((s.s + 1.0) / (st.s_c + 25000.0)) - model.unseen AS delta
          FROM s JOIN st USING (label) JOIN model USING (label)),
td AS (SELECT line_id, label FROM docs WHERE side = 'test'),
x AS (SELECT line_id, sum(weight) AS total FROM w WHERE side = 'test' GROUP BY line_id),
dd AS (SELECT w.line_id, theta.c, sum(w.weight * theta.delta) AS extra
       FROM w JOIN theta ON w.bucket = theta.bucket WHERE w.side = 'test' GROUP BY w.line_id, theta.c),
sc AS (SELECT td.line_id, td.label AS y, model.label AS c,
              model.prior + coalesce(x.total, 0.0) * model.unseen + coalesce(dd.extra, 0.0) AS score
       FROM td CROSS JOIN model LEFT JOIN x ON x.line_id = td.line_id
       LEFT JOIN dd ON dd.line_id = td.line_id AND dd.c = model.label),
r AS (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY score DESC, c ASC) AS rk FROM sc)
SELECT line_id, y AS label, c AS prediction FROM r WHERE rk = 1"""
TOPIC_CONFUSION_SQL = f"SELECT label, prediction, count(*) AS lines FROM ({TOPIC_PREDICTIONS_SQL}) GROUP BY ALL"
TOPIC_ACCURACY_SQL = f"""
SELECT label, count(*) AS test_rows, sum(CASE WHEN label = prediction THEN 1 ELSE 0 END)::BIGINT AS correct,
       sum(CASE WHEN label = prediction THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM ({TOPIC_PREDICTIONS_SQL}) GROUP BY label"""
RELOADED_TOPIC_PREDICTIONS_SQL = f"SELECT line_id, prediction FROM ({TOPIC_PREDICTIONS_SQL})"
