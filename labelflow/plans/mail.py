"""English mail jobs: tokens, hashed counts and the logistic spam filter.

Mail lines are filtered at the Parquet scan (language, folder), projected to
the needed columns, and deduplicated by line id with one shuffle that leaves
them partitioned by line id.  The filter's training rows are folder 'normal'
(label 1) and 'spam' (label 0); 'inbox' lines are scored.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.functions.hashing import DEFAULT_NUM_FEATURES, hash_bucket, split_unit
from labelflow.functions.text import java_split
from labelflow.operators.features import hashing_tf, to_arrays
from labelflow.operators.linear import LinearModel, fit_logistic_gd, predict_binary as score_binary
from labelflow.operators.prepare import union_corpora as bag_union, with_label as constant_label
from labelflow.plans import JobOutput
from labelflow.plans.sql_text import java_split as _split, split_unit as _split_unit_sql, token_bucket as _bucket
from labelflow.session import scratch_path
from labelflow.sources.tables import once_per_key, read_table

NUM_FEATURES = DEFAULT_NUM_FEATURES
ITERATIONS = 100
STEP = 1.0
REG = 0.01
THRESHOLD = 0.5
SEED = 11
EVAL_TRAIN_SHARE = 0.8
LABELS = {"normal": 1.0, "spam": 0.0}


def mail_lines(
    spark: SparkSession,
    folder: str,
    lang: str,
    folders: list[str] | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Mail lines of one language (and folders), one row per line id."""
    cols = columns or ["line_id", "mailbox_id", "folder", "body"]
    df = read_table(spark, folder, "mail_lines").where(F.col("lang") == lang)
    if folders:
        df = df.where(F.col("folder").isin(folders))
    return once_per_key(df.select(*cols), "line_id")


def english_tokens(body) -> F.Column:
    """Tokens of an English body: single-space split, Java-style; null is ''."""
    return java_split(F.coalesce(body, F.lit("")), " ")


def mail_counts(lines: DataFrame, keep: tuple[str, ...] = (), vectors: bool = False) -> DataFrame:
    """Term counts of English mail bodies: long ``(id, *keep, bucket, value)``, or ``(id, *keep, features)``."""
    tokens = lines.select("line_id", *keep, english_tokens(F.col("body")).alias("tokens"))
    return hashing_tf(tokens, "line_id", "tokens", NUM_FEATURES, keep, vectors)


def labelled_mail(spark: SparkSession, folder: str) -> DataFrame:
    """English 'normal' and 'spam' lines with their label."""
    lines = mail_lines(spark, folder, "en", list(LABELS))
    label = F.when(F.col("folder") == "normal", F.lit(1.0)).otherwise(F.lit(0.0))
    return lines.withColumn("label", label)


def train_spam_filter(labelled: DataFrame, keep_steps: tuple[int, ...] = ()) -> LinearModel:
    """Logistic descent on the hashed counts of ``labelled`` lines."""
    rows = labelled.select(F.col("line_id").alias("id"), "label")
    return fit_logistic_gd(rows, mail_counts(labelled, ("label",), vectors=True), NUM_FEATURES, ITERATIONS, STEP, REG, keep_steps=keep_steps)


def score_lines(lines: DataFrame, model: LinearModel) -> DataFrame:
    """``line_id``, the lines' other columns but the body, ``probability``, ``prediction``.

    The other columns ride along in the per-line group-by, so no join back
    to the lines is needed.
    """
    keep = tuple(c for c in lines.columns if c not in ("line_id", "body"))
    scored = score_binary(mail_counts(lines, keep), model, keys=("id", *keep))
    return scored.withColumnRenamed("id", "line_id")


def hashing_tf_query(spark: SparkSession, folder: str) -> DataFrame:
    """Raw term counts over 25000 buckets per English line."""
    lines = mail_lines(spark, folder, "en", columns=["line_id", "body"])
    return to_arrays(mail_counts(lines, vectors=True), "line_id", "buckets", "counts")


def split_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Single-space tokens of every English body; a null body gives null."""
    lines = mail_lines(spark, folder, "en", columns=["line_id", "body"])
    return lines.select("line_id", java_split(F.col("body"), " ").alias("tokens"))


def with_label(spark: SparkSession, folder: str) -> DataFrame:
    """English normal mail labelled 1.0 and spam 0.0, bodies unchanged."""
    lines = mail_lines(spark, folder, "en", list(LABELS), ["line_id", "folder", "body"])
    label = F.when(F.col("folder") == "normal", F.lit(1.0)).otherwise(F.lit(0.0))
    return lines.select("line_id", label.alias("label"), "body")


def union_corpora(spark: SparkSession, folder: str) -> DataFrame:
    """Bag union of the labelled normal and spam corpora."""
    normal = constant_label(mail_lines(spark, folder, "en", ["normal"], ["line_id", "body"]), LABELS["normal"])
    spam = constant_label(mail_lines(spark, folder, "en", ["spam"], ["line_id", "body"]), LABELS["spam"])
    return bag_union(normal, spam).select("line_id", "label", "body")


def bucket_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Buckets shared by two or more distinct tokens, with occurrence counts.

    Counting is two-level: occurrences per (bucket, token) first, partially
    aggregated in every task, then tokens per bucket, so a very common token
    or bucket never reaches one task as raw rows.
    """
    lines = mail_lines(spark, folder, "en", columns=["line_id", "body"]).where(F.col("body").isNotNull())
    tokens = lines.select(F.explode(java_split(F.col("body"), " ")).alias("token"))
    per_token = tokens.groupBy(hash_bucket(F.col("token"), NUM_FEATURES).alias("bucket"), "token").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_token.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("distinct_tokens"), F.sum("n").alias("occurrences"))
        .where(F.col("distinct_tokens") >= 2)
    )


def fit_logistic_gd_job(spark: SparkSession, folder: str) -> JobOutput:
    model = train_spam_filter(labelled_mail(spark, folder))
    weights = model.weights_frame(spark)
    history = loss_table(spark, model)
    return JobOutput(weights, {"loss_history": history}, {"iterations": model.iterations})


def fit_logistic_gd_table(spark: SparkSession, folder: str) -> DataFrame:
    """Non-zero weights of the logistic spam filter."""
    return fit_logistic_gd_job(spark, folder).result


def loss_table(spark: SparkSession, model: LinearModel) -> DataFrame:
    rows = [(t + 1, float(v)) for t, v in enumerate(model.loss_history)]
    return spark.createDataFrame(rows, "iteration int, loss double")


def logistic_loss_history(spark: SparkSession, folder: str) -> DataFrame:
    """Regularised training loss before every descent step taken."""
    model = train_spam_filter(labelled_mail(spark, folder))
    return loss_table(spark, model)


def predict_binary(spark: SparkSession, folder: str) -> DataFrame:
    """Every English line (all folders) scored by the spam filter."""
    model = train_spam_filter(labelled_mail(spark, folder))
    lines = mail_lines(spark, folder, "en", columns=["line_id", "body"])
    return score_lines(lines, model).select("line_id", "probability", "prediction")


def inbox_predictions(spark: SparkSession, folder: str, model: LinearModel, columns: list[str] | None = None) -> DataFrame:
    cols = columns or ["line_id", "mailbox_id", "body"]
    lines = mail_lines(spark, folder, "en", ["inbox"], cols)
    keep = [c for c in cols if c != "body"]
    return score_lines(lines, model).select(*keep, "prediction")


def filter_spam_job(spark: SparkSession, folder: str) -> JobOutput:
    model = train_spam_filter(labelled_mail(spark, folder))
    scored = inbox_predictions(spark, folder, model)
    return JobOutput(scored, {"weights": model.weights_frame(spark)}, {"iterations": model.iterations})


def filter_spam(spark: SparkSession, folder: str) -> DataFrame:
    """Spam-filter prediction for every English inbox line."""
    return filter_spam_job(spark, folder).result


def held_out_spam_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions for the 20% held-out labelled lines of a filter trained on the rest."""
    labelled = labelled_mail(spark, folder)
    u = split_unit(F.col("line_id"), SEED)
    model = train_spam_filter(labelled.where(u < F.lit(EVAL_TRAIN_SHARE)))
    test = labelled.where(u >= F.lit(EVAL_TRAIN_SHARE))
    return score_lines(test.select("line_id", "label", "body"), model).select("line_id", "label", "prediction")


def evaluate_spam_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out test rows and correct predictions per label (80/20 split)."""
    scored = held_out_spam_scores(spark, folder)
    hit = (F.col("prediction") == F.col("label")).cast("long")
    return scored.groupBy("label").agg(F.count(F.lit(1)).alias("test_rows"), F.sum(hit).alias("correct"))


def spam_filter_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F1 of each class on the held-out labelled mail.

    Each scored row is counted once for each class (a two-element explode),
    so all figures come from one partially aggregated group-by.
    """
    scored = held_out_spam_scores(spark, folder)
    c = F.col("class")
    per = (
        scored.select("label", "prediction", F.explode(F.array(F.lit(0.0), F.lit(1.0))).alias("class"))
        .groupBy("class")
        .agg(
            F.sum(((F.col("label") == c) & (F.col("prediction") == c)).cast("long")).alias("tp"),
            F.sum((F.col("prediction") == c).cast("long")).alias("predicted"),
            F.sum((F.col("label") == c).cast("long")).alias("support"),
        )
    )
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted"))
    recall = F.when(F.col("support") > 0, F.col("tp") / F.col("support"))
    f1 = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    )
    return (
        per.select(c.alias("label"), "support", precision.alias("precision"), recall.alias("recall"))
        .withColumn("f1", f1)
        .select("label", "precision", "recall", "f1", "support")
    )


def spam_rate_by_mailbox(spark: SparkSession, folder: str) -> DataFrame:
    """Per mailbox: English inbox lines, lines flagged as spam, and the share."""
    scored = filter_spam(spark, folder)
    flagged = (F.col("prediction") == 0.0).cast("long")
    return scored.groupBy("mailbox_id").agg(
        F.count(F.lit(1)).alias("inbox_lines"), F.sum(flagged).alias("flagged")
    ).withColumn("share", F.col("flagged") / F.col("inbox_lines"))


def save_linear_model(model: LinearModel, spark: SparkSession, path: str) -> None:
    """Store weights (non-zero rows) and parameters under ``path``."""
    params = {
        "num_features": model.num_features,
        "threshold": model.threshold if model.threshold is not None else THRESHOLD,
        "intercept": model.intercept,
        "iterations": model.iterations,
    }
    model.weights_frame(spark).write.mode("overwrite").parquet(f"{path}/weights")
    spark.createDataFrame([(json.dumps(params),)], "params string").coalesce(1).write.mode("overwrite").json(f"{path}/params")


def load_linear_model(spark: SparkSession, path: str) -> LinearModel:
    """Read a model written by :func:`save_linear_model`."""
    params = json.loads(spark.read.json(f"{path}/params").first()["params"])
    w = np.zeros(int(params["num_features"]))
    pdf = spark.read.parquet(f"{path}/weights").toPandas()
    w[pdf["bucket"].to_numpy(dtype="int64")] = pdf["weight"].to_numpy(dtype="float64")
    return LinearModel(w, float(params["intercept"]), int(params["iterations"]), [], float(params["threshold"]))


def train_and_save(spark: SparkSession, folder: str, path: str) -> None:
    """Training run of the daily scoring pair: fit the filter and store it."""
    save_linear_model(train_spam_filter(labelled_mail(spark, folder)), spark, path)


def score_saved(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Scoring run: load the stored filter and score the English inbox."""
    return inbox_predictions(spark, folder, load_linear_model(spark, path))


def score_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """Train and store the filter, then score the inbox with the loaded copy."""
    path = scratch_path(spark, "spam-model")
    train_and_save(spark, folder, path)
    return score_saved(spark, folder, path)


MERGE_CUTOFF = "2026-04-01 00:00:00+00:00"


def merge_into(spark: SparkSession, table_path: str, batch: DataFrame, key: str) -> str:
    """Upsert ``batch`` into the keyed table stored at ``table_path``.

    Versions are folders ``v<N>``; a merge writes the next version with
    batch rows replacing target rows of the same key and new keys added,
    nothing deleted.  When the batch changes nothing (every batch row is
    already present with the same values, found by a null-safe anti join on
    all columns) no version is written, so applying the same batch twice is
    a no-op.  Returns the current version.
    """
    current = latest_version(spark, table_path)
    # An interrupted merge leaves a folder without a success mark; its number is not used again.
    path = f"{table_path}/v{max(_versions(spark, table_path), default=0) + 1}"
    if current is None:
        batch.write.mode("errorifexists").parquet(path)
        return path
    target = spark.read.parquet(current)
    incoming = batch.select(*target.columns)
    same = [incoming[c].eqNullSafe(target[c]) for c in target.columns]
    changes = incoming.join(target, same, "left_anti")
    if changes.isEmpty():
        return current
    kept = target.join(batch.select(key), key, "left_anti")
    kept.unionByName(incoming).write.mode("errorifexists").parquet(path)
    return path


def _versions(spark: SparkSession, table_path: str) -> dict[int, bool]:
    """Number of each ``v<N>`` folder under ``table_path``, and whether its write has finished."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return {}
    folders = [status.getPath() for status in fs.listStatus(p)]
    names = [(f.getName(), f) for f in folders]
    return {int(n[1:]): fs.exists(f.suffix("/_SUCCESS")) for n, f in names if n.startswith("v") and n[1:].isdigit()}


def latest_version(spark: SparkSession, table_path: str) -> str | None:
    """Path of the newest finished ``v<N>`` folder under ``table_path``, or None."""
    finished = [n for n, done in _versions(spark, table_path).items() if done]
    return f"{table_path}/v{max(finished)}" if finished else None


def merge_mail_predictions_job(spark: SparkSession, folder: str, table_path: str | None = None) -> JobOutput:
    model = train_spam_filter(labelled_mail(spark, folder))
    batch = inbox_predictions(spark, folder, model, ["line_id", "mailbox_id", "received_at", "body"])
    scored = scratch_path(spark, "scored-inbox")
    batch.write.parquet(scored)  # scored once for all merges
    batch = spark.read.parquet(scored)
    table_path = table_path or scratch_path(spark, "mail-predictions")
    first = batch.where(F.col("received_at") < F.to_timestamp(F.lit(MERGE_CUTOFF)))
    v1 = merge_into(spark, table_path, first, "line_id")
    v2 = merge_into(spark, table_path, batch, "line_id")
    v3 = merge_into(spark, table_path, batch, "line_id")
    return JobOutput(spark.read.parquet(v3), {}, {"versions": [v1, v2, v3], "noop": v2 == v3})


def merge_mail_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed prediction table after an initial load and two identical merges."""
    return merge_mail_predictions_job(spark, folder).result


# Reference SQL (DuckDB) for the mail queries that need no hashing.
LABELLED_ENGLISH_MAIL_SQL = """
SELECT DISTINCT line_id, CASE WHEN folder = 'normal' THEN 1.0 ELSE 0.0 END::DOUBLE AS label, body
FROM mail_lines WHERE lang = 'en' AND folder IN ('normal', 'spam')"""
ENGLISH_TOKENS_SQL = f"""
SELECT line_id, {_split('body', ' ', ' ')} AS tokens
FROM (SELECT DISTINCT line_id, body FROM mail_lines WHERE lang = 'en')"""

_ENGLISH_TOKENS = f"""
    SELECT line_id, unnest({_split("coalesce(body, '')", ' ', ' ')}) AS tok
    FROM (SELECT DISTINCT line_id, body FROM mail_lines WHERE lang = 'en')"""
ENGLISH_TERM_COUNTS_SQL = f"""
WITH l AS (SELECT DISTINCT line_id FROM mail_lines WHERE lang = 'en'),
b AS (SELECT line_id, bucket, count(*)::DOUBLE AS c
      FROM (SELECT line_id, {_bucket('tok')} AS bucket FROM ({_ENGLISH_TOKENS}))
      GROUP BY line_id, bucket)
SELECT l.line_id,
       coalesce(list(b.bucket ORDER BY b.bucket) FILTER (WHERE b.bucket IS NOT NULL), []::INTEGER[]) AS buckets,
       coalesce(list(b.c ORDER BY b.bucket) FILTER (WHERE b.bucket IS NOT NULL), []::DOUBLE[]) AS counts
FROM l LEFT JOIN b USING (line_id) GROUP BY l.line_id"""
SHARED_BUCKETS_SQL = f"""
WITH t AS (SELECT unnest({_split('body', ' ', ' ')}) AS tok
           FROM (SELECT DISTINCT line_id, body FROM mail_lines WHERE lang = 'en' AND body IS NOT NULL)),
p AS (SELECT {_bucket('tok')} AS bucket, tok, count(*) AS n FROM t GROUP BY ALL)
SELECT bucket, count(*) AS distinct_tokens, CAST(sum(n) AS BIGINT) AS occurrences
FROM p GROUP BY bucket HAVING count(*) >= 2"""


# Logistic descent in SQL: weights are rows (bucket, w); each step joins them
# with the training counts, takes each line's margin with a window, and sums
# residual × count per bucket.  Empty lines count in n and add ln 2 to the loss.
def descent_sql(lab_sql: str, counts_sql: str) -> str:
    """Logistic descent steps ``(t, bucket, w, loss)`` in SQL.

    ``lab_sql`` gives the training documents (``line_id``); ``counts_sql``
    their counts ``(line_id, y, bucket, v)``.
    """
    return f"""
    WITH RECURSIVE
    lab AS ({lab_sql}),
    x AS ({counts_sql}),
    n AS (SELECT count(*) AS n, count(*) - (SELECT count(DISTINCT line_id) FROM x) AS n_empty FROM lab),
    it(t, bucket, w, done, loss) AS (
        SELECT 0, CAST(range AS INTEGER), 0.0::DOUBLE, false, NULL::DOUBLE FROM range({NUM_FEATURES})
        UNION ALL
        SELECT t, bucket, w,
               t > 1 AND sqrt(sum((w - old) * (w - old)) OVER ()) < 0.001 * greatest(sqrt(sum(w * w) OVER ()), 1.0),
               (sum(lsum) OVER () + nn.n_empty * ln(2.0)) / nn.n + 0.005 * sum(old * old) OVER ()
        FROM (
            SELECT any_value(t) + 1 AS t, bucket, any_value(w) AS old,
                   (1 - 0.01 / sqrt(any_value(t) + 1)) * any_value(w)
                     - 1.0 / sqrt(any_value(t) + 1)
                       * coalesce(sum((1.0 / (1.0 + exp(-m)) - y) * v), 0.0) / any_value(nn.n) AS w,
                   coalesce(sum(CASE WHEN first_row THEN greatest(m, 0.0) - m * y + ln(1 + exp(-abs(m))) END), 0.0) AS lsum
            FROM (
                SELECT it.t, it.bucket, it.w, x.line_id, x.v, x.y,
                       sum(x.v * it.w) OVER (PARTITION BY x.line_id) AS m,
                       x.line_id IS NOT NULL
                         AND row_number() OVER (PARTITION BY x.line_id ORDER BY it.bucket) = 1 AS first_row
                FROM it LEFT JOIN x ON x.bucket = it.bucket
                WHERE it.t < {ITERATIONS} AND NOT it.done
            ) CROSS JOIN n nn
            GROUP BY bucket
        ) CROSS JOIN n nn
    )
    SELECT t, bucket, w, loss FROM it"""


def _spam_descent_sql(train_filter: str = "true") -> str:
    split = _split("coalesce(body, '')", " ", " ")
    lab = f"""
        SELECT DISTINCT line_id, CASE WHEN folder = 'normal' THEN 1.0 ELSE 0.0 END AS y, body
        FROM mail_lines WHERE lang = 'en' AND folder IN ('normal', 'spam') AND {train_filter}"""
    counts = f"""
        SELECT line_id, y, bucket, count(*)::DOUBLE AS v
        FROM (SELECT line_id, y, {_bucket('tok')} AS bucket
              FROM (SELECT line_id, y, unnest({split}) AS tok FROM ({lab})))
        GROUP BY ALL"""
    return descent_sql(lab, counts)


def final_weights_sql(descent: str) -> str:
    """Non-zero weights ``(bucket, weight)`` after the last step of ``descent``."""
    return f"SELECT bucket, w AS weight FROM ({descent}) WHERE t = (SELECT max(t) FROM ({descent})) AND w <> 0"


def _scored_mail_sql(lines_sql: str, keep: str, train_filter: str = "true") -> str:
    """``line_id, <keep>, probability, prediction`` of ``lines_sql`` rows under the filter."""
    split = _split("coalesce(body, '')", " ", " ")
    return f"""
    WITH l AS ({lines_sql}),
    c AS (SELECT line_id, bucket, count(*)::DOUBLE AS v
          FROM (SELECT line_id, {_bucket('tok')} AS bucket FROM (SELECT line_id, unnest({split}) AS tok FROM l))
          GROUP BY ALL),
    m AS (SELECT c.line_id, sum(c.v * w.weight) AS margin
          FROM c JOIN ({final_weights_sql(_spam_descent_sql(train_filter))}) w USING (bucket) GROUP BY c.line_id)
    SELECT l.line_id, {keep} 1.0 / (1.0 + exp(-coalesce(m.margin, 0.0))) AS probability,
           CASE WHEN 1.0 / (1.0 + exp(-coalesce(m.margin, 0.0))) > 0.5 THEN 1.0 ELSE 0.0 END AS prediction
    FROM l LEFT JOIN m USING (line_id)"""


_INBOX_LINES = "SELECT DISTINCT line_id, mailbox_id, received_at, body FROM mail_lines WHERE lang = 'en' AND folder = 'inbox'"
_HELD_OUT = f"{_split_unit_sql('line_id')} >= 0.8"
_TRAINED = f"{_split_unit_sql('line_id')} < 0.8"

SPAM_WEIGHTS_SQL = final_weights_sql(_spam_descent_sql())
SPAM_LOSS_HISTORY_SQL = f"SELECT DISTINCT CAST(t AS INTEGER) AS iteration, loss FROM ({_spam_descent_sql()}) WHERE t >= 1"
SPAM_PROBABILITIES_SQL = (
    "SELECT line_id, probability, prediction FROM ("
    + _scored_mail_sql("SELECT DISTINCT line_id, body FROM mail_lines WHERE lang = 'en'", "")
    + ")"
)
INBOX_PREDICTIONS_SQL = f"SELECT line_id, mailbox_id, prediction FROM ({_scored_mail_sql(_INBOX_LINES, 'l.mailbox_id,')})"
INBOX_ARRIVALS_SQL = (
    f"SELECT line_id, mailbox_id, received_at, prediction FROM ({_scored_mail_sql(_INBOX_LINES, 'l.mailbox_id, l.received_at,')})"
)
MAILBOX_SPAM_SHARE_SQL = f"""
SELECT mailbox_id, count(*) AS inbox_lines, CAST(sum(CASE WHEN prediction = 0.0 THEN 1 ELSE 0 END) AS BIGINT) AS flagged,
       sum(CASE WHEN prediction = 0.0 THEN 1 ELSE 0 END) / count(*) AS share
FROM ({INBOX_PREDICTIONS_SQL}) GROUP BY mailbox_id"""
_HELD_OUT_SCORES = f"""
    SELECT line_id, label, prediction FROM ({_scored_mail_sql(
        "SELECT DISTINCT line_id, body, CASE WHEN folder = 'normal' THEN 1.0 ELSE 0.0 END AS label "
        f"FROM mail_lines WHERE lang = 'en' AND folder IN ('normal', 'spam') AND {_HELD_OUT}",
        "l.label,",
        _TRAINED,
    )})"""
HELD_OUT_SPAM_COUNTS_SQL = f"""
SELECT label, count(*) AS test_rows, CAST(sum(CASE WHEN prediction = label THEN 1 ELSE 0 END) AS BIGINT) AS correct
FROM ({_HELD_OUT_SCORES}) GROUP BY label"""
HELD_OUT_SPAM_QUALITY_SQL = f"""
WITH s AS ({_HELD_OUT_SCORES}),
k AS (SELECT unnest([0.0, 1.0]) AS c),
agg AS (SELECT k.c, sum(CASE WHEN s.label = k.c AND s.prediction = k.c THEN 1 ELSE 0 END) AS tp,
               sum(CASE WHEN s.prediction = k.c THEN 1 ELSE 0 END) AS predicted,
               sum(CASE WHEN s.label = k.c THEN 1 ELSE 0 END) AS support
        FROM k CROSS JOIN s GROUP BY k.c),
pr AS (SELECT c, CASE WHEN predicted > 0 THEN tp / predicted END AS p, CASE WHEN support > 0 THEN tp / support END AS r,
              support FROM agg)
SELECT c AS label, p AS precision, r AS recall, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) END AS f1,
       CAST(support AS BIGINT) AS support FROM pr"""
