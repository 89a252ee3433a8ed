"""Toxicity scores from gradient-boosted trees over a few dense features of each text.

The features are rates: insults for each word, insults close to a second-person
word, capitals, exclamation marks and other signs, and words that hide letters
behind look-alike signs or repeat them.  Insults are known by their first
letters, so inflected forms count too.  Those word beginnings are partly given
and partly learned: beginnings that occur in many more toxic documents than
others tell.  Trees and the isotonic curve that turns their margin into a
probability are trained by Spark ML on labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.llm import flat
from labelflow.session import scratch_path

#: Common insults in English, German, French and Spanish; the learned ones come on top.
INSULTS = (
    *("idiot", "moron", "stupid", "dumbass", "pathetic", "worthless", "loser", "scum", "trash", "disgusting", "asshole", "bastard", "bitch", "retard", "fuck", "cunt"),
    *("arschloch", "dummkopf", "schlampe", "wichser", "abschaum", "missgeburt", "hurensohn"),
    *("connard", "salaud", "salope", "imbécile", "enculé", "ordure", "crétin"),
    *("estúpid", "imbécil", "gilipollas", "pendejo", "cabrón", "basura", "escoria"),
)
#: Words for the one who is spoken to, in the same languages.
SECOND_PERSON = ("you", "your", "yours", "yourself", "ur", "du", "dein", "deine", "dich", "dir", "ihr", "euch", "tu", "toi", "ton", "ta", "tes", "vous", "votre", "vos", "tú", "ti", "te", "tus", "usted", "ustedes", "vosotros")

FEATURES = ("insults", "strong_insults", "insult_weight", "log_insults", "insults_near_you", "second_person", "capitals", "capital_words", "exclamations", "signs", "disguised_words", "disguised_insults", "stretched_words")

#: Bytes of the shortest and longest word beginning; eight fit one integer.
_SHORTEST, _LONGEST = 4, 8
#: Words between an insult and a second-person word that still count as close.
_CLOSE = 4

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LETTER = np.zeros(256, bool)
_LETTER[ord("a") : ord("z") + 1] = _LETTER[ord("A") : ord("Z") + 1] = _LETTER[128:] = True
#: The letters that digits and signs stand for in disguised words.
_UNMASKED = _LOWER.copy()
_UNMASKED[np.frombuffer(b"013457@$!|", np.uint8)] = np.frombuffer(b"oieastasii", np.uint8)


@dataclass(frozen=True)
class Lexicon:
    """Word beginnings, packed into integers in ascending order, with the strength of each as an insult."""

    starts: np.ndarray
    weights: np.ndarray

    def look_up(self, beginnings: np.ndarray) -> np.ndarray:
        """The weight of each beginning, 0 for unknown ones."""
        at = np.minimum(np.searchsorted(self.starts, beginnings), len(self.starts) - 1)
        return np.where(self.starts[at] == beginnings, self.weights[at], 0.0)


@dataclass(frozen=True)
class ToxicityModel:
    """What scoring needs; without trees, every text gets the share of toxic labels."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None
    curve: IsotonicRegressionModel | None
    share: float


def _first_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The first eight bytes of each word as an integer; shorter words end in zeros."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    return eight[starts] & _mask(np.minimum(ends - starts, 8))


def _mask(n_bytes: np.ndarray | int) -> np.ndarray:
    return np.uint64(2**64 - 1) >> (np.uint64(64) - np.asarray(n_bytes, np.uint64) * np.uint64(8))


def _packed(words: Sequence[str]) -> np.ndarray:
    raw = [w.lower().encode()[:_LONGEST] for w in words]
    return np.array([int.from_bytes(w, "little") for w in raw], np.uint64)


def _trimmed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of non-space bytes, without the signs around it."""
    starts, ends = flat.words(data, offsets)
    inner = np.flatnonzero(_LETTER[data] | ((data - np.uint8(48)) < 10) | np.isin(data, np.frombuffer(b"@$", np.uint8)))
    if not len(inner):
        return starts[:0], ends[:0]
    first = np.searchsorted(inner, starts)
    last = np.searchsorted(inner, ends) - 1
    some = last >= first
    return inner[first[some]], inner[last[some]] + 1


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts of each half a word beginning occurs, by batch."""
    for batch in flat.chunks(batches, "text"):
        data, offsets = flat.utf8(batch.column("text"))
        data = _LOWER[data]
        starts, ends = _trimmed_words(data, offsets)
        text = np.searchsorted(offsets, starts, side="right") - 1
        head = _first_bytes(data, starts, ends)
        long_enough = [ends - starts >= n for n in range(_SHORTEST, _LONGEST + 1)]
        start = np.concatenate([head[some] & _mask(n) for n, some in enumerate(long_enough, _SHORTEST)])
        row = np.concatenate([text[some] for some in long_enough])
        order = np.lexsort((row, start))
        start, row = start[order], row[order]
        new = np.ones(len(start), bool)
        new[1:] = (start[1:] != start[:-1]) | (row[1:] != row[:-1])
        kind = (2 * batch.column("half").to_numpy() + batch.column("toxic").to_numpy())[row[new]]
        own, where = np.unique(start[new], return_index=True)
        counts = [np.add.reduceat((kind == k).astype(np.int64), where) if len(own) else np.zeros(0, np.int64) for k in range(4)]
        yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), *map(pa.array, counts)], ["start", "other0", "toxic0", "other1", "toxic1"])


def learn_lexicons(texts: DataFrame, entries: int = 2000, evidence: float = 15.0) -> list[Lexicon]:
    """Lexicons from half 0, half 1 and all of ``texts`` (``half, toxic, text``, the first two 0 or 1).

    Each holds the given insults and at most ``entries`` word beginnings: those
    that tell toxic texts best, with a likelihood ratio of ``evidence`` or more.
    """
    path = scratch_path(texts.sparkSession, "word-beginnings")
    kinds = ["other0", "toxic0", "other1", "toxic1"]
    counts = texts.mapInArrow(_beginnings, "start long, " + ", ".join(f"{k} long" for k in kinds)).groupBy("start").agg(*[F.sum(k).alias(k) for k in kinds])
    counts.where("toxic0 + toxic1 >= 3").write.parquet(path)
    counts = texts.sparkSession.read.parquet(path)
    sizes = {(r.half, r.toxic): r["count"] for r in texts.groupBy("half", "toxic").count().collect()}
    given = np.unique(_packed(INSULTS))

    def lexicon(halves: tuple[int, ...]) -> Lexicon:
        known, weights = given, np.full(len(given), 4.0)
        n_other, n_toxic = (sum(sizes.get((h, k), 0) for h in halves) for k in (0, 1))
        if n_other and n_toxic:
            a, b = F.expr("+".join(f"toxic{h}" for h in halves)), F.expr("+".join(f"other{h}" for h in halves))
            share = n_toxic / (n_toxic + n_other)
            # Likelihood ratio of "toxic texts use it at their own rate" against "all use it alike".
            ratio = lambda x, expected: F.when(x > 0, x * F.log(x / expected)).otherwise(0.0)
            gain = 2 * (ratio(a, (a + b) * share) + ratio(b, (a + b) * (1 - share)))
            weight = F.log((a + 0.5) / (n_toxic + 1.0)) - F.log((b + 0.5) / (n_other + 1.0))
            best = counts.where(a >= 3).select("start", gain.alias("gain"), weight.alias("weight")).where((F.col("gain") >= evidence) & (F.col("weight") >= 1.5))
            learned = best.orderBy(F.desc("gain"), "start").limit(entries).toPandas()
            own = learned["start"].to_numpy(np.int64).view(np.uint64)
            new = ~np.isin(own, known)
            known, weights = np.concatenate([known, own[new]]), np.concatenate([weights, learned["weight"].to_numpy(float)[new]])
        order = np.argsort(known)
        return Lexicon(known[order], weights[order])

    return [lexicon((0,)), lexicon((1,)), lexicon((0, 1))]


def text_features(lexicon: Lexicon, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` for each text; all are 0 for a text without words."""
    n_texts = len(offsets) - 1
    starts, ends = _trimmed_words(data, offsets)
    text = np.searchsorted(offsets, starts, side="right") - 1
    count = lambda which, weights=None: np.bincount(text[which], None if weights is None else weights[which], n_texts)
    n_words = np.maximum(np.bincount(text, minlength=n_texts), 1)

    def strength(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        head = _first_bytes(table[data], starts, ends)
        best = np.zeros(len(head))
        for n in range(_SHORTEST, _LONGEST + 1):
            best = np.maximum(best, lexicon.look_up(head & _mask(n)))
        return head, best

    head, insult = strength(_LOWER)
    hit = insult > 0
    you = np.isin(head, _packed(SECOND_PERSON)) & (ends - starts <= _LONGEST)
    near = np.zeros(len(hit), bool)
    for step in range(1, _CLOSE + 1):
        together = text[step:] == text[:-step]
        near[step:] |= you[:-step] & together
        near[:-step] |= you[step:] & together

    letters = _LETTER[data]
    capital = (data - np.uint8(65)) < 26
    in_word = lambda marks: np.concatenate([[0], np.cumsum(marks)])[ends] - np.concatenate([[0], np.cumsum(marks)])[starts]
    n_letters = in_word(letters)
    disguised = (n_letters > 0) & (in_word(~letters & (data != ord("-")) & (data != ord("'"))) > 0)
    masked = disguised & ~hit & (strength(_UNMASKED)[1] > 0)
    same = np.zeros(len(data), bool)
    same[2:] = letters[2:] & (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]) & (data[2:] < 128)
    n_bytes = np.maximum(np.diff(offsets), 1)
    sum_of = lambda marks: flat.row_sums(marks, offsets)
    signs = (data > 32) & ~letters & ~((data - np.uint8(48)) < 10) & ~np.isin(data, np.frombuffer(b".,", np.uint8))
    return np.stack(
        [
            count(hit) / n_words,
            count(insult >= 3) / n_words,
            count(hit, insult) / n_words,
            np.log1p(count(hit)),
            count(hit & near) / n_words,
            count(you) / n_words,
            sum_of(capital) / np.maximum(sum_of(letters), 1),
            count((in_word(capital) == ends - starts) & (ends - starts > 1)) / n_words,
            sum_of((data == ord("!")) | (data == ord("?"))) / n_words,
            sum_of(signs) / n_bytes,
            count(disguised) / n_words,
            count(masked) / n_words,
            count(in_word(same) > 0) / n_words,
        ],
        axis=1,
    )


def add_features(documents: DataFrame, lexicon: Lexicon, text_column: str = "text", into: str = "features") -> DataFrame:
    """The rows of ``documents`` with the array ``into``, which replaces a column of that name; a null text counts as empty."""

    def describe(text: pa.Array) -> pa.Array:
        parts = [text_features(lexicon, *flat.utf8(b.column("text"))) for b in flat.chunks(iter([pa.RecordBatch.from_arrays([text], ["text"])]), "text")]
        values = np.concatenate(parts) if parts else np.zeros((0, len(FEATURES)))
        return pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))

    return documents.withColumn(into, F.arrow_udf(describe, "array<double>")(F.col(f"`{text_column}`")))


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample: int = 20000, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Train on at most ``sample`` documents that ``labels`` marks with 0 or 1, chosen by a hash of their id.

    Other labels and ids without a document are ignored; an id that is labelled
    twice takes its higher label.  The trees see each half of the sample through
    the lexicon of the other half, so that they do not trust words learned by
    heart.  Three quarters of the sample train them, one quarter the curve.
    """
    spark = documents.sparkSession
    known = labels.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{label_column}`").cast("int").alias("toxic")).where("id is not null and toxic in (0, 1)")
    chosen = known.groupBy("id").agg(F.max("toxic").alias("toxic")).withColumn("place", F.xxhash64("id")).orderBy("place", "id").limit(sample)
    texts = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    path = scratch_path(spark, "labelled-texts")
    part = F.pmod("place", F.lit(8)).cast("int")
    texts.join(F.broadcast(chosen), "id").select((part % 2).alias("half"), (part < 2).alias("calibrates"), "toxic", "text").write.parquet(path)
    texts = spark.read.parquet(path)
    first, second, lexicon = learn_lexicons(texts)

    path = scratch_path(spark, "toxicity-features")
    rows = add_features(texts.where("half = 1"), first).unionByName(add_features(texts.where("half = 0"), second))
    rows.select("calibrates", F.col("toxic").cast("double").alias("label"), "features").write.parquet(path)
    rows = spark.read.parquet(path).withColumn("features", array_to_vector("features"))
    share = rows.agg(F.avg("label")).first()[0] or 0.0
    both = lambda some: some.select("label").distinct().count() == 2
    if not both(rows):
        return ToxicityModel(lexicon, None, None, share)
    train, held_back = rows.where("not calibrates"), rows.where("calibrates")
    if not both(train) or not both(held_back):  # too few rows to divide
        train = held_back = rows
    trees = GBTClassifier(maxIter=30, maxDepth=4, stepSize=0.2, minInstancesPerNode=5, seed=1).fit(train)
    margins = trees.transform(held_back).select("label", vector_to_array("rawPrediction")[1].alias("margin"))
    return ToxicityModel(lexicon, trees, IsotonicRegression(featuresCol="margin", predictionCol="score").fit(margins), share)


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_column: str = "text", into: str = "toxicity") -> DataFrame:
    """The rows of ``documents`` with the probability that each text is toxic in ``into``, which replaces a column of that name.

    Empty and null texts have no features and get the probability that the trees
    give such texts.  Rows that repeat an id are scored one by one.
    """
    others = [c for c in documents.columns if c != into]
    if model.trees is None:
        return documents.select(*[F.col(f"`{c}`") for c in others], F.lit(model.share).alias(into))
    rows = add_features(documents.select(F.struct("*").alias("row"), F.col(f"`{text_column}`").alias("text")), model.lexicon)
    rows = rows.select("row", array_to_vector("features").alias("features"))
    scored = model.trees.transform(rows).select("row", vector_to_array("rawPrediction")[1].alias("margin"))
    scored = model.curve.transform(scored)
    return scored.select(*[F.col("row").getField(c).alias(c) for c in others], F.col("score").alias(into))
