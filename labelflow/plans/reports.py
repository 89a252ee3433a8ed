"""Reports that explain the trained models and check what they were trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelflow.functions.hashing import hash_bucket, split_unit
from labelflow.operators.text import tokenize
from labelflow.plans import mail, topics

STEP_COUNTS = (10, 25, 50, 100)
TOP_BUCKETS = 20
TOP_TOKENS = 5


def audit_training_mail(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled English messages that recur under both labels or on both sides of the split."""
    lines = mail.labelled_mail(spark, folder)
    train = split_unit(F.col("line_id"), mail.SEED) < F.lit(mail.EVAL_TRAIN_SHARE)
    count = lambda condition, name: F.count(F.when(condition, 1)).alias(name)
    # One count per distinct body and task crosses the network, however often a body recurs.
    found = lines.groupBy(F.coalesce("body", F.lit("")).alias("body")).agg(
        count(F.col("folder") == "normal", "normal_lines"), count(F.col("folder") == "spam", "spam_lines"), count(train, "train_lines"), count(~train, "test_lines")
    )
    return found.where("(normal_lines > 0 and spam_lines > 0) or (train_lines > 0 and test_lines > 0)")


def explain_spam_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of each flagged inbox message that spoke most for spam."""
    model = mail.train_spam_filter(mail.labelled_mail(spark, folder))
    lines = mail.mail_lines(spark, folder, "en", ["inbox"], ["line_id", "body"])
    flagged = mail.score_lines(lines, model).where("prediction = 0.0").select("line_id")
    tokens = lines.join(flagged, "line_id", "left_semi").select("line_id", F.explode(mail.english_tokens(F.col("body"))).alias("token"))
    counted = tokens.groupBy("line_id", "token").agg(F.count("*").alias("occurrences"))
    # At most one weight per hash bucket.
    weights = F.broadcast(model.weights_frame(spark))
    found = counted.withColumn("bucket", hash_bucket(F.col("token"), mail.NUM_FEATURES)).join(weights, "bucket")
    found = found.withColumn("contribution", F.col("occurrences") * F.col("weight")).withColumn("compared", F.round("contribution", 9)).where("compared < 0")
    rank = F.row_number().over(Window.partitionBy("line_id").orderBy("compared", "token"))
    return found.withColumn("rank", rank).where(F.col("rank") <= TOP_TOKENS).select("line_id", "rank", "token", "occurrences", "contribution")


def spam_filter_by_step_count(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of the spam filter after 10, 25, 50 and 100 steps of one training run."""
    labelled = mail.labelled_mail(spark, folder)
    unit = split_unit(F.col("line_id"), mail.SEED)
    model = mail.train_spam_filter(labelled.where(unit < F.lit(mail.EVAL_TRAIN_SHARE)), keep_steps=STEP_COUNTS)
    test = labelled.where(unit >= F.lit(mail.EVAL_TRAIN_SHARE)).select("line_id", "label", "body")
    weights = [(int(b), *(float(model.weights_after(n)[b]) for n in STEP_COUNTS)) for b in range(mail.NUM_FEATURES)]
    names = [f"after_{n}" for n in STEP_COUNTS]
    weights = F.broadcast(spark.createDataFrame(weights, "bucket int, " + ", ".join(f"{n} double" for n in names)))
    margins = mail.mail_counts(test, ("label",)).join(weights, "bucket", "left").groupBy("id", "label")
    margins = margins.agg(*[F.coalesce(F.sum(F.col("value") * F.col(n)), F.lit(0.0)).alias(n) for n in names])
    # A probability above one half is a margin above nought.
    hits = [F.struct(F.lit(n).alias("steps"), ((F.col(name) > 0).cast("double") == F.col("label")).cast("long").alias("hit")) for n, name in zip(STEP_COUNTS, names, strict=True)]
    counted = margins.select(F.inline(F.array(*hits))).groupBy("steps").agg(F.count("*").alias("test_rows"), F.sum("hit").alias("correct"))
    return counted.withColumn("accuracy", F.col("correct") / F.col("test_rows"))


def topic_top_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """The hash buckets with the highest weight in each topic, with their most frequent token."""
    features = topics.TopicFeatures(topics.load_topic_corpus(spark, folder))
    model = topics.fit_topic_model(features)
    rank = F.row_number().over(Window.partitionBy("label").orderBy(F.desc(F.round("log_theta", 9)), "bucket"))
    top = model.theta.withColumn("rank", rank).where(F.col("rank") <= TOP_BUCKETS)
    train = features.docs.where("side = 'train'")
    tokens = tokenize(train, "text").select("label", F.explode("tokens").alias("token")).groupBy("label", "token").agg(F.count("*").alias("n"))
    tokens = tokens.withColumn("bucket", hash_bucket(F.col("token"), topics.NUM_FEATURES))
    # The most frequent token, the first by bytes among equals.
    main = tokens.groupBy("label", "bucket").agg(F.min(F.struct((-F.col("n")).alias("n"), "token")).alias("main"))
    return top.join(main, ["label", "bucket"]).select("label", "rank", "bucket", "log_theta", "main.token")
