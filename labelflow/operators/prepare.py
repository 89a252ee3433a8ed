"""Row preparation: labelling, filtering, splitting, balancing, previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelflow.functions.hashing import DEFAULT_SEED, side_of, split_unit

# Small lookup tables above this many rows are joined by shuffle, not broadcast.
BROADCAST_ROWS = 1_000_000

POSITIVE_RATINGS = ("5",)
NEGATIVE_RATINGS = ("1", "2", "3")


def with_label(df: DataFrame, value: float, out: str = "label") -> DataFrame:
    """Give every row of a corpus the same class label."""
    return df.withColumn(out, F.lit(float(value)))


def union_corpora(*dfs: DataFrame) -> DataFrame:
    """Bag union of corpora by column name; repeated rows all stay."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def filter_ratings(df: DataFrame, ratings: Sequence[str], col: str = "rating") -> DataFrame:
    """Keep rows whose rating string is exactly one of ``ratings``."""
    return df.where(F.col(col).isin(list(ratings)))


def label_sentiment(
    df: DataFrame,
    positive: Sequence[str] = POSITIVE_RATINGS,
    negative: Sequence[str] = NEGATIVE_RATINGS,
    col: str = "rating",
) -> DataFrame:
    """Positive ratings get label 0, negative ones label 1; others are dropped.

    Comparison is on the raw string, so '5.0' or ' 5' is neither.
    """
    lab = F.when(F.col(col).isin(list(positive)), F.lit(0)).when(F.col(col).isin(list(negative)), F.lit(1))
    return df.withColumn("label", lab).where(F.col("label").isNotNull())


def numeric_table(df: DataFrame, names: Sequence[str], key: str | None = None) -> DataFrame:
    """Name columns and type them as doubles; nulls stay null."""
    cols = ([F.col(key)] if key else []) + [F.col(n).cast("double").alias(n) for n in names]
    return df.select(*cols)


def decode_labels(df: DataFrame, names: dict[float, str], default: str, col: str = "prediction", out: str = "verdict") -> DataFrame:
    """Map class numbers to names; anything unlisted, null included, is ``default``."""
    expr = F.lit(default)
    for value, name in reversed(list(names.items())):
        expr = F.when(F.col(col) == F.lit(float(value)), F.lit(name)).otherwise(expr)
    return df.withColumn(out, expr)


def split_rows(
    df: DataFrame,
    key: str,
    weights: Sequence[float] = (0.8, 0.2),
    names: Sequence[str] = ("train", "test"),
    seed: int = DEFAULT_SEED,
    out: str = "side",
) -> DataFrame:
    """Reproducible split keyed by ``key``: adds the side name.

    The side depends only on (seed, key), never on partitioning, so sides are
    disjoint and exhaustive and a rerun gives the same split.
    """
    return df.withColumn(out, side_of(split_unit(F.col(key), seed), weights, names))


def balance_classes(
    df: DataFrame,
    label_col: str,
    keep_label,
    cut_label,
    order_cols: Sequence[str],
    key: str,
    ranges: int = 4096,
) -> DataFrame:
    """Keep every ``keep_label`` row and the first n ``cut_label`` rows.

    n is the number of ``keep_label`` rows; the cut rows are ordered by
    ``order_cols``, which end with ``key``, a unique integer without nulls.
    With fewer cut rows than n all are kept.

    No row moves: counts per leading order value show in which value the n-th
    row lies.  Its key is then narrowed down by counting rows in ``ranges`` equal
    ranges of keys at a time, and one filter does the cut.
    """
    label = F.col(label_col)
    cut = df.where(label == F.lit(cut_label))
    missing = df.where(label == F.lit(keep_label)).count()
    if missing == 0:
        return df.where(label == F.lit(keep_label))
    lead = F.struct(F.lit(0).alias("_"), *order_cols[:-1])
    sizes = cut.groupBy(lead.alias("lead")).count()
    upto = F.sum("count").over(Window.orderBy("lead"))
    last = sizes.select("lead", upto.alias("upto"), "count").where(F.col("upto") >= missing).orderBy("upto").first()
    if last is None:
        return df.where(label.isin([keep_label, cut_label]))
    missing -= last["upto"] - last["count"]
    border = F.struct(*[F.lit(v).alias(k) for k, v in last["lead"].asDict().items()])
    inside = cut.where(lead == border)
    low, high = inside.agg(F.min(key), F.max(key)).first()
    while low < high:
        step = -(-(high - low + 1) // max(ranges, 2))
        part = F.expr(f"(`{key}` - {low}L) div {step}L")
        counts = sorted(inside.where(F.col(key).between(low, high)).groupBy(part.alias("part")).count().collect())
        for number, count in counts:
            if count >= missing:
                low, high = low + number * step, min(low + number * step + step - 1, high)
                break
            missing -= count
    return df.where((label == F.lit(keep_label)) | ((label == F.lit(cut_label)) & ((lead < border) | ((lead == border) & (F.col(key) <= low)))))


def preview(df: DataFrame, order_cols: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``order_cols`` order (a top-n report)."""
    return df.orderBy(*order_cols).limit(n)
