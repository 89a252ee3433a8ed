"""Review jobs: 'rating,text' lines to balanced, segmented, hashed sentiment data.

Ratings are compared as raw strings ('5.0' and ' 5' are not '5').  Five
stars is the positive class (label 0); one to three stars the negative class
(label 1); everything else is dropped.  Balancing keeps every positive and
the harshest negatives first, up to the number of positives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.functions.hashing import DEFAULT_NUM_FEATURES, split_unit
from labelflow.operators.metrics import accuracy
from labelflow.operators.naive_bayes import fit_naive_bayes, predict_naive_bayes
from labelflow.operators.features import hashing_tf_long, to_arrays
from labelflow.operators.prepare import (
    balance_classes as balance,
    filter_ratings as keep_ratings,
    label_sentiment as sentiment_label,
)
from labelflow.operators.text import filter_token_length_long, collect_tokens
from labelflow.plans import JobOutput
from labelflow.plans.sql_text import java_split as _split, segmented_tokens as _segmented, split_unit as _unit, token_bucket as _bucket, token_lists as _token_lists
from labelflow.plans.chinese_mail import prepared_tokens
from labelflow.sources.parsers import parse_rated_reviews
from labelflow.sources.tables import read_table

RATINGS = ("1", "2", "3", "5")
SEED = 11
TRAIN_SHARE = 0.8
TOKEN_LENGTH = 0
NUM_FEATURES = DEFAULT_NUM_FEATURES


def load_rated_reviews_job(spark: SparkSession, folder: str) -> JobOutput:
    lines = read_table(spark, folder, "review_lines", ["line_id", "shop_id", "line"])
    valid, rejected = parse_rated_reviews(lines)
    return JobOutput(valid, {"quarantine": rejected})


def load_rated_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, shop_id, rating, text`` of lines with exactly two fields."""
    return load_rated_reviews_job(spark, folder).result


def filter_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews whose rating string is exactly 1, 2, 3 or 5."""
    return keep_ratings(load_rated_reviews(spark, folder), RATINGS).select("line_id", "rating", "text")


def label_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment label per review: 5 stars → 0, 1 to 3 stars → 1."""
    return sentiment_label(load_rated_reviews(spark, folder)).select("line_id", "rating", "label", "text")


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews per raw rating string."""
    return load_rated_reviews(spark, folder).groupBy("rating").agg(F.count(F.lit(1)).alias("reviews"))


def sentiment_counts_by_shop(spark: SparkSession, folder: str) -> DataFrame:
    """Positive and negative reviews per shop, before balancing."""
    labelled = sentiment_label(load_rated_reviews(spark, folder))
    return labelled.groupBy("shop_id").agg(
        F.sum((F.col("label") == 0).cast("long")).alias("positives"),
        F.sum((F.col("label") == 1).cast("long")).alias("negatives"),
    )


def balanced_reviews(spark: SparkSession, folder: str) -> DataFrame:
    labelled = sentiment_label(load_rated_reviews(spark, folder))
    return balance(labelled, "label", 0, 1, ["rating", "line_id"], "line_id")


def balance_classes(spark: SparkSession, folder: str) -> DataFrame:
    """All positive reviews and as many negatives, harshest ratings first."""
    return balanced_reviews(spark, folder).select("line_id", "rating", "label")


def review_tokens(spark: SparkSession, folder: str, reviews: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    toks = prepared_tokens(spark, folder, reviews.select("line_id", *keep, "text"), "line_id", "text", keep)
    return filter_token_length_long(toks, TOKEN_LENGTH)


def filter_token_length(spark: SparkSession, folder: str) -> DataFrame:
    """Segmented, stop-word-free review tokens of the configured exact length."""
    reviews = load_rated_reviews(spark, folder).repartition(F.col("line_id"))
    return collect_tokens(review_tokens(spark, folder, reviews), "line_id")


def sentiment_features_job(spark: SparkSession, folder: str) -> JobOutput:
    kept = balanced_reviews(spark, folder).repartition(F.col("line_id"))
    tokens = review_tokens(spark, folder, kept, ("label",)).select("id", "label", "token")
    counts = hashing_tf_long(tokens, NUM_FEATURES, ("label",))
    return JobOutput(to_arrays(counts, "line_id", "buckets", "counts", keep=("label",)))


def sentiment_features(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced sentiment examples with hashed term counts of the segmented text."""
    return sentiment_features_job(spark, folder).result


def sentiment_classifier_job(spark: SparkSession, folder: str) -> JobOutput:
    """Naive Bayes on the balanced review features, 80/20 split by line id."""
    kept = balanced_reviews(spark, folder).withColumn("label", F.col("label").cast("double"))
    kept = kept.repartition(F.col("line_id"))
    tokens = review_tokens(spark, folder, kept, ("label",)).select("id", "label", "token")
    counts = hashing_tf_long(tokens, NUM_FEATURES, ("label",))
    u = split_unit(F.col("id"), SEED)
    rows = kept.select(F.col("line_id").alias("id"), "label")
    model = fit_naive_bayes(rows.where(u < F.lit(TRAIN_SHARE)), counts.where(u < F.lit(TRAIN_SHARE)), NUM_FEATURES, 1.0)
    pred = predict_naive_bayes(counts.where(u >= F.lit(TRAIN_SHARE)), model, keys=("id", "label"))
    scored = pred.select(F.col("id").alias("line_id"), "label", "prediction")
    return JobOutput(scored, {"accuracy": accuracy(scored), "model": model.table()})


def sentiment_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out sentiment predictions of naive Bayes on segmented review words."""
    return sentiment_classifier_job(spark, folder).result


# Reference SQL (DuckDB) for the review queries.


_TWO_FIELD_REVIEWS = f"""
    SELECT line_id, shop_id, f[1] AS rating, f[2] AS text
    FROM (SELECT line_id, shop_id, {_split('line', ',', ',')} AS f FROM review_lines)
    WHERE len(f) = 2"""

TWO_FIELD_REVIEWS_SQL = _TWO_FIELD_REVIEWS
LISTED_RATINGS_SQL = f"""
SELECT line_id, rating, text FROM ({_TWO_FIELD_REVIEWS}) WHERE rating IN ('1', '2', '3', '5')"""
SENTIMENT_LABELS_SQL = f"""
SELECT line_id, rating, CAST(CASE WHEN rating = '5' THEN 0 ELSE 1 END AS INTEGER) AS label, text
FROM ({_TWO_FIELD_REVIEWS}) WHERE rating IN ('1', '2', '3', '5')"""
REVIEWS_PER_RATING_SQL = f"""
SELECT rating, count(*) AS reviews FROM ({_TWO_FIELD_REVIEWS}) GROUP BY rating"""
SENTIMENT_PER_SHOP_SQL = f"""
SELECT shop_id, sum(CASE WHEN rating = '5' THEN 1 ELSE 0 END) AS positives,
       sum(CASE WHEN rating IN ('1', '2', '3') THEN 1 ELSE 0 END) AS negatives
FROM ({_TWO_FIELD_REVIEWS}) WHERE rating IN ('1', '2', '3', '5') GROUP BY shop_id"""
BALANCED_REVIEWS_SQL = f"""
WITH l AS (
    SELECT line_id, rating, CASE WHEN rating = '5' THEN 0 ELSE 1 END AS label
    FROM ({_TWO_FIELD_REVIEWS}) WHERE rating IN ('1', '2', '3', '5')),
n AS (SELECT count(*) AS n FROM l WHERE label = 0),
neg AS (SELECT *, row_number() OVER (ORDER BY rating, line_id) AS rn FROM l WHERE label = 1)
SELECT line_id, rating, CAST(label AS INTEGER) AS label FROM l WHERE label = 0
UNION ALL
SELECT line_id, rating, CAST(label AS INTEGER) AS label FROM neg WHERE rn <= (SELECT n FROM n)"""
_REVIEW_TEXT = f"SELECT line_id, text FROM ({_TWO_FIELD_REVIEWS})"
REVIEW_TOKENS_SQL = _token_lists(_REVIEW_TEXT, _segmented(_REVIEW_TEXT, True))
_BALANCED_TEXT = f"""
    SELECT b.line_id, b.label, r.text FROM ({BALANCED_REVIEWS_SQL}) b JOIN ({_TWO_FIELD_REVIEWS}) r USING (line_id)"""
SENTIMENT_FEATURES_SQL = f"""
WITH d AS ({_BALANCED_TEXT}),
b AS (SELECT line_id, bucket, count(*)::DOUBLE AS c
      FROM (SELECT line_id, {_bucket('tok')} AS bucket
            FROM ({_segmented(f"SELECT line_id, text FROM ({_BALANCED_TEXT})", True)}))
      GROUP BY line_id, bucket)
SELECT d.line_id, d.label,
       coalesce(list(b.bucket ORDER BY b.bucket) FILTER (WHERE b.bucket IS NOT NULL), []::INTEGER[]) AS buckets,
       coalesce(list(b.c ORDER BY b.bucket) FILTER (WHERE b.bucket IS NOT NULL), []::DOUBLE[]) AS counts
FROM d LEFT JOIN b USING (line_id) GROUP BY d.line_id, d.label"""
SENTIMENT_PREDICTIONS_SQL = f"""
WITH docs AS (SELECT line_id, CAST(label AS DOUBLE) AS label,
                     CASE WHEN {_unit('line_id')} < 0.8 THEN 'train' ELSE 'test' END AS side
              FROM ({_BALANCED_TEXT})),
w AS (SELECT c.line_id, d.label, d.side, c.bucket, c.v AS weight
      FROM (SELECT line_id, {_bucket('tok')} AS bucket, count(*)::DOUBLE AS v
            FROM ({_segmented(f"SELECT line_id, text FROM ({_BALANCED_TEXT})", True)}) GROUP BY ALL) c
      JOIN docs d USING (line_id)),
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
