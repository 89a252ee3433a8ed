"""Parsers for the raw line formats, each with a quarantine of bad lines.

Every parser returns ``(valid, rejected)`` DataFrames.  Rejected lines keep
their id, raw text and a reason, so they can be stored and inspected instead
of failing the job or vanishing silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.functions.numbers import DECIMAL_PATTERN, parse_finite
from labelflow.functions.text import java_split, java_trim
from labelflow.session import materialize

# Dense example dialects per dataset: (field separator, feature separator,
# number of features).  'classes' and 'scaled' are 'y,x1 x2 ...'; 'prices'
# is 'y|x1,x2'.
# Small lookup tables above this many rows are joined by shuffle, not broadcast.
BROADCAST_ROWS = 1_000_000

VECTOR_DIALECTS = {
    "classes": (",", " ", 3),
    "scaled": (",", " ", 8),
    "prices": ("|", ",", 2),
}


# A sparse 'i:v' piece: an integer, and a decimal that characters up to U+0020 may surround.
INDEX_PATTERN = r"^[+-]?[0-9]+:[^:]*$"
PAIR_PATTERN = rf"^[+-]?[0-9]+:[\x00-\x20]*{DECIMAL_PATTERN.strip('^$')}[\x00-\x20]*$"


def once_per_row(df: DataFrame, parsed) -> DataFrame:
    """Append the fields of the struct ``parsed``, evaluated once per row.

    Parsing builds several arrays from the same pieces and validity checks
    read them repeatedly.  A filter on a computed column would be pushed
    below the projection with the whole parse expression copied into it;
    producing the struct through a one-element ``inline`` generator keeps
    the filter above it, so each line is parsed exactly once.
    """
    fields = [c for c in df.columns]
    return df.select(*fields, F.inline(F.array(parsed)))


def _regex_literal(sep: str) -> str:
    return "\\" + sep if sep in r".$|()[]{}^?*+\\" else sep


def _parse_dense(line, field_sep: str, feature_sep: str):
    fields = java_split(line, _regex_literal(field_sep))
    pieces = java_split(F.get(fields, 1), _regex_literal(feature_sep))
    features = F.transform(pieces, lambda p: parse_finite(p))
    return fields, features


def parse_vector_lines(lines: DataFrame, dialects: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse dense ``label<sep>features`` lines by their dataset's dialect.

    Valid lines have exactly two top-level fields, a finite label and the
    dataset's number of finite features.  Output columns: ``line_id``,
    ``dataset``, ``label``, ``features array<double>``.
    """
    dialects = dialects or VECTOR_DIALECTS
    label = None
    features = None
    nfields = None
    expected = None
    for name, (fsep, xsep, width) in dialects.items():
        fields, feats = _parse_dense(F.col("line"), fsep, xsep)
        is_ds = F.col("dataset") == name
        label = F.when(is_ds, parse_finite(F.get(fields, 0))) if label is None else label.when(is_ds, parse_finite(F.get(fields, 0)))
        features = F.when(is_ds, feats) if features is None else features.when(is_ds, feats)
        nfields = F.when(is_ds, F.size(fields)) if nfields is None else nfields.when(is_ds, F.size(fields))
        expected = F.when(is_ds, F.lit(width)) if expected is None else expected.when(is_ds, F.lit(width))
    parsed = once_per_row(
        lines.select("line_id", "dataset", "line"),
        F.struct(
            label.alias("label"),
            features.alias("features"),
            nfields.alias("_fields"),
            expected.alias("_width"),
        ),
    )
    reason = (
        F.when(F.col("_width").isNull(), F.lit("unknown dataset"))
        .when(F.col("_fields") != 2, F.lit("field count"))
        .when(F.col("label").isNull(), F.lit("bad label"))
        .when(F.size("features") != F.col("_width"), F.lit("feature count"))
        .when(~F.forall("features", lambda x: x.isNotNull()), F.lit("bad feature"))
    )
    parsed = once_per_row(parsed, F.struct(reason.alias("reason")))
    valid = parsed.where(F.col("reason").isNull()).select("line_id", "dataset", "label", "features")
    rejected = parsed.where(F.col("reason").isNotNull()).select("line_id", "dataset", "line", "reason")
    return valid, rejected


def parse_libsvm_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse sparse ``label i:v i:v ...`` lines.

    Lines that are empty after trimming, or start with '#', are skipped.
    Pieces are separated by runs of spaces; indices are 1-based integers and
    must be at least 1 and strictly ascending; values must be finite.
    Returns ``(valid, rejected, skipped)``; valid rows have ``line_id``,
    ``dataset``, ``label``, ``indices`` (0-based) and ``values``.  The
    per-dataset width is added by :func:`with_libsvm_width`.
    """
    t = java_trim(F.col("line"))
    base = lines.select("line_id", "dataset", "line", t.alias("_t"))
    skip = (F.col("_t") == "") | F.col("_t").startswith("#")
    skipped = base.where(skip).select("line_id", "dataset", "line")
    pieces = F.filter(F.split(F.col("_t"), " "), lambda p: p != "")
    body = base.where(~skip).select("line_id", "dataset", "line", pieces.alias("_pieces"))
    later = F.slice("_pieces", 2, F.greatest(F.size("_pieces") - 1, F.lit(0)))
    index = lambda p: F.substring_index(p, ":", 1).try_cast("int")
    # One pattern decides over a good piece; the cast ignores the same surrounding characters as the pattern.
    pairs = F.transform(
        later,
        lambda p: F.when(p.rlike(PAIR_PATTERN), F.struct(index(p).alias("i"), F.substring_index(p, ":", -1).try_cast("double").alias("v"))),
    )
    parsed = once_per_row(body, F.struct(parse_finite(F.get("_pieces", 0)).alias("label"), pairs.alias("_pairs")))
    ascending = F.forall(
        F.transform("_pairs", lambda s, k: (k == 0) | (s["i"] > F.get("_pairs", k - 1)["i"])),
        lambda ok: ok,
    )
    readable = F.forall("_pairs", lambda s: s["i"].isNotNull() & F.coalesce(F.abs(s["v"]) < float("inf"), F.lit(False)))
    bad_index = F.exists(later, lambda p: F.when(p.rlike(INDEX_PATTERN), index(p)).isNull())
    reason = (
        F.when(F.col("label").isNull(), F.lit("bad label"))
        .when(~readable, F.when(bad_index, F.lit("bad index")).otherwise(F.lit("bad value")))
        .when(~F.forall("_pairs", lambda s: s["i"] >= 1), F.lit("index below 1"))
        .when(~ascending, F.lit("indices not ascending"))
    )
    parsed = once_per_row(parsed, F.struct(reason.alias("reason")))
    valid = parsed.where(F.col("reason").isNull()).select(
        "line_id",
        "dataset",
        "label",
        F.transform("_pairs", lambda s: s["i"] - 1).alias("indices"),
        F.col("_pairs.v").alias("values"),
    )
    rejected = parsed.where(F.col("reason").isNotNull()).select("line_id", "dataset", "line", "reason")
    return valid, rejected, skipped


def with_libsvm_width(valid: DataFrame) -> DataFrame:
    """Add ``width``: the largest 1-based index over the lines of each dataset.

    The per-dataset maximum is a small aggregate (one row per dataset) joined
    back by broadcast; a dataset holding most rows costs nothing extra since
    the maximum is pre-aggregated in every task.  It is stored, so that lines
    are not parsed again for its size and for the join.
    """
    widths = valid.groupBy("dataset").agg(
        F.coalesce(F.max(F.array_max("indices")) + 1, F.lit(0)).cast("int").alias("width")
    )
    widths = materialize(widths)
    side = F.broadcast(widths) if widths.count() <= BROADCAST_ROWS else widths
    return valid.join(side, "dataset").select(
        "line_id", "dataset", "label", "width", "indices", "values"
    )


def parse_rated_reviews(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rating,text`` review lines at ASCII commas, Java-style.

    Only lines with exactly two fields are kept; the rating stays the raw
    string.  Output: ``line_id``, ``shop_id``, ``rating``, ``text``.
    """
    fields = java_split(F.col("line"), ",")
    parsed = lines.select("line_id", "shop_id", "line", fields.alias("_f"))
    ok = F.size("_f") == 2
    valid = parsed.where(ok).select(
        "line_id", "shop_id", F.get("_f", 0).alias("rating"), F.get("_f", 1).alias("text")
    )
    rejected = parsed.where(~ok).select(
        "line_id", "line", F.lit("field count").alias("reason")
    )
    return valid, rejected


def parse_topic_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``category,text`` news lines; text after a second comma is dropped.

    Lines with fewer than two fields or a category that is not a finite
    number are rejected.  Output: ``line_id``, ``label`` (double), ``text``.
    """
    fields = java_split(F.col("line"), ",")
    parsed = lines.select(
        "line_id",
        "line",
        F.size(fields).alias("_n"),
        parse_finite(F.get(fields, 0)).alias("label"),
        F.get(fields, 1).alias("text"),
    )
    reason = F.when(F.col("_n") < 2, F.lit("no text field")).when(
        F.col("label").isNull(), F.lit("bad category")
    )
    parsed = parsed.withColumn("reason", reason)
    valid = parsed.where(F.col("reason").isNull()).select("line_id", "label", "text")
    rejected = parsed.where(F.col("reason").isNotNull()).select("line_id", "line", "reason")
    return valid, rejected
