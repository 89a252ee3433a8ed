"""Text operators: cleaning, splitting, tokenizing and dictionary segmentation.

Token lists come in two shapes.  The array form ``(id, tokens)`` is what a
reader sees.  The long form ``(id, ridx, start, neg_len, token)`` has one row
per token and is what the feature operators consume without re-exploding;
its rows sort by ``(ridx, start, neg_len)`` into the token order, and a row
with a null token stands for a document that has no tokens left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelflow.functions.text import delete_literal, fold_fullwidth, java_split, java_trim

# The private-use bullet followed by a tab that decorates recruitment mail.
BULLET_TAB = "\uf0b2\t"

# Maximal runs of Han characters or of lower-case ASCII letters and digits.
RUN_PATTERN = r"(\p{IsHan}+|[a-z0-9]+)"

# Characters ahead of a position that are compared without going back to the text.
LOOK_AHEAD = 8

# Text that one task segments.  Each character becomes a row of about 300 bytes in the task's sorts.
CHARACTERS_PER_TASK = 250_000

# A dictionary with more rows than this is joined by shuffle, not broadcast.
BROADCAST_ROWS = 2_000_000


def strip_pattern(df: DataFrame, col: str, literal: str = BULLET_TAB, out: str | None = None) -> DataFrame:
    """Delete every occurrence of ``literal`` from ``col``; null stays null."""
    return df.withColumn(out or col, delete_literal(col, literal))


def split_tokens(df: DataFrame, col: str, sep: str = " ", out: str = "tokens") -> DataFrame:
    """Split ``col`` at each single ``sep`` character, Java-style.

    Case, punctuation and other white space pass unchanged; inner empty
    tokens stay, trailing ones go; null gives null.
    """
    return df.withColumn(out, java_split(F.col(col), _quote(sep)))


def explode_fragments(df: DataFrame, id_col: str, col: str, sep: str = " ") -> DataFrame:
    """One row per ``sep``-separated fragment: ``id``, ``pos``, ``fragment``.

    Empty fragments are documents too; a null text gives no rows.
    """
    parts = java_split(F.col(col), _quote(sep))
    return df.select(id_col, F.posexplode(parts).alias("pos", "fragment")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def tokenize(df: DataFrame, col: str, out: str = "tokens") -> DataFrame:
    """Lower-case ``col`` and split it at every single white-space character.

    White space is space, tab, CR, LF, FF and VT; splitting is Java-style, so
    a double space yields an empty token and '' yields [''].
    """
    return df.withColumn(out, java_split(F.lower(F.col(col)), r"\s"))


def fold_text(c):
    """Fold full-width ASCII forms to ASCII, then lower-case."""
    return F.lower(fold_fullwidth(c))


def prepare_dictionary(words: DataFrame, word_col: str = "word") -> DataFrame:
    """Distinct dictionary words, trimmed and folded like text; empties dropped."""
    w = fold_text(java_trim(F.col(word_col)))
    return words.select(w.alias("word")).where(F.col("word") != "").distinct()


def prepare_stoplist(stop: DataFrame, token_col: str = "token") -> DataFrame:
    """Distinct stop tokens, trimmed; comparison against them is exact."""
    t = java_trim(F.col(token_col))
    return stop.select(t.alias("stop")).where(F.col("stop").isNotNull()).distinct()


def _maybe_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def _in_small_tasks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Deal documents out by id, to so many tasks that each gets about ``CHARACTERS_PER_TASK``.

    Partitions sized by their bytes of text would hold far too many rows once
    the text is taken apart.  What fits one task stays where it is.
    """
    size = docs.agg(F.sum(F.length(text_col))).first()[0] or 0
    if size <= CHARACTERS_PER_TASK:
        return docs
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return docs.repartition(max(cores, -(-size // CHARACTERS_PER_TASK)), id_col)


def _by_beginning(dictionary: DataFrame) -> DataFrame:
    """Dictionary words of two or more characters under their first two: ``head, words``.

    Each word comes with its first ``LOOK_AHEAD`` characters and its length.
    """
    word = F.struct("word", F.left("word", F.lit(LOOK_AHEAD)).alias("first"), F.length("word").alias("n"))
    longer = dictionary.where(F.length("word") > 1)
    return longer.groupBy(F.substring("word", 1, 2).alias("_head")).agg(F.collect_list(word).alias("_words"))


def segment_long(
    docs: DataFrame, id_col: str, text_col: str, dictionary: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Finest-grained dictionary segmentation, in long form.

    The text is folded (full-width to ASCII, lower case) and cut into
    maximal runs of Han characters or of [a-z0-9]; everything else separates
    runs.  A Latin or digit run is one token.  In a Han run every substring
    found in the dictionary is a token, overlapping ones included, and every
    Han character that no found word covers is a token on its own.  Tokens
    order by start position, longer first; repeats stay.

    The dictionary is kept as the top of a prefix tree: words hang under their
    first two characters.  One pass over a run gives the characters ahead of
    every position, a (size-checked) broadcast join finds the words that begin
    like that, and only those are compared, so the work depends neither on the
    longest word nor on the square of a run's length.  Coverage is a running
    maximum over each run.
    ``dictionary`` is the output of :func:`prepare_dictionary`.  Output
    columns: ``id``, the ``keep`` columns, ``ridx``, ``start``, ``neg_len``,
    ``token`` (null for a document without tokens).
    """
    n_words = dictionary.count()
    words = _maybe_broadcast(_by_beginning(dictionary), n_words)
    singles = dictionary.where(F.length("word") == 1).select(F.col("word").alias("_char"), F.lit(True).alias("_single"))
    singles = _maybe_broadcast(singles, n_words)

    runs = F.regexp_extract_all(fold_text(F.col(text_col)), F.lit(RUN_PATTERN), 1)
    exploded = _in_small_tasks(docs, id_col, text_col).select(F.col(id_col).alias("id"), *keep, F.posexplode_outer(runs).alias("ridx", "run"))
    is_han = F.col("run").rlike(r"^\p{IsHan}")
    ahead = F.regexp_extract_all("run", F.lit(f"(?=(.{{1,{LOOK_AHEAD}}}))."), 1)
    places = exploded.select(
        "id", *keep, "ridx", "run", is_han.alias("han"), F.posexplode_outer(F.when(is_han, ahead).otherwise(F.array("run"))).alias("start", "ahead")
    )
    places = places.withColumn("_head", F.when(F.col("han"), F.substring("ahead", 1, 2))).withColumn("_char", F.when(F.col("han"), F.substring("ahead", 1, 1)))
    looked = places.join(words, "_head", "left").join(singles, "_char", "left")

    def stands_here(w):
        rest = F.substring(F.col("run"), F.col("start") + 1, w["n"]) == w["word"]
        return F.col("ahead").startswith(w["first"]) & ((w["n"] <= LOOK_AHEAD) | rest)

    found = F.transform(F.filter("_words", stands_here), lambda w: F.struct((-w["n"]).alias("neg_len"), w["word"].alias("token")))
    looked = looked.select("id", *keep, "ridx", "start", "han", F.when(F.col("han"), F.col("_char")).otherwise(F.col("ahead")).alias("own"), "_single", found.alias("found"))
    # A null neg_len, where nothing was found, leaves the reach null.
    reach = F.col("start") - F.array_min("found")["neg_len"]
    frame = Window.partitionBy("id", "ridx").orderBy("start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    looked = looked.withColumn("_reach", F.max(reach).over(frame))
    alone = ~F.col("han") | F.coalesce("_single", F.lit(False)) | F.col("_reach").isNull() | (F.col("_reach") <= F.col("start"))
    own = F.array(F.struct((-F.length("own")).alias("neg_len"), F.col("own").alias("token")))
    none = F.array().cast("array<struct<neg_len:int,token:string>>")
    tokens = F.concat(F.coalesce("found", none), F.when(alone, own).otherwise(none))
    return looked.select("id", *keep, F.col("ridx").cast("int").alias("ridx"), "start", F.inline(tokens))


def remove_stopwords_long(tokens: DataFrame, stoplist: DataFrame) -> DataFrame:
    """Null out tokens equal to a stop entry (exact match); order and repeats stay.

    ``stoplist`` is the output of :func:`prepare_stoplist`; it is broadcast
    when its size allows.  Rows are kept (with a null token) so documents
    whose every token is a stop word still appear with no tokens.
    """
    n = stoplist.count()
    stops = _maybe_broadcast(stoplist.select(F.col("stop").alias("token"), F.lit(True).alias("_stop")), n)
    joined = tokens.join(stops, "token", "left")
    return joined.select(
        *[c for c in tokens.columns if c != "token"],
        F.when(F.col("_stop").isNull(), F.col("token")).alias("token"),
    )


def filter_token_length_long(tokens: DataFrame, length: int = 0) -> DataFrame:
    """Keep tokens of exactly ``length`` code points; 0 keeps every token."""
    if length == 0:
        return tokens
    return tokens.withColumn("token", F.when(F.length("token") == length, F.col("token")))


def collect_tokens(tokens: DataFrame, id_col: str = "id", out: str = "tokens", keep: tuple[str, ...] = ()) -> DataFrame:
    """Long tokens back to ``(id, *keep, tokens)`` in token order; no tokens gives []."""
    item = F.when(
        F.col("token").isNotNull(), F.struct("ridx", "start", "neg_len", "token")
    )
    return tokens.groupBy(F.col("id").alias(id_col), *keep).agg(
        F.transform(F.array_sort(F.collect_list(item)), lambda s: s["token"]).alias(out)
    )


def _quote(sep: str) -> str:
    return "\\" + sep if sep in r".$|()[]{}^?*+\\" else sep
