"""Quality filter: plain counts with fixed limits, then a trained classifier.

The classifier is a logistic regression on hashed word n-grams and character
n-grams, trained on documents with a quality label.  A text is described by how
often each n-gram occurs relative to its length, so its score is an average of
weights over all of its words and characters and one pass over the text finds
it.  Scores become probabilities by a calibration on labelled rows that the
training has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelflow.llm import flat

#: Buckets for word n-grams; character n-grams have as many of their own.
_BUCKET_BITS = 16
_CHARS = 3
_BUCKETS = 2 << _BUCKET_BITS

_COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityModel:
    """One weight per bucket, and slope and offset that turn a score into a probability."""

    weights: np.ndarray
    slope: float
    offset: float


def _first_and_next(starts: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """Indices of the starts that have n - 1 more behind them in the same text."""
    text = np.searchsorted(offsets, starts, side="right")
    return np.flatnonzero(text[: len(text) - n + 1] == text[n - 1 :]) if len(text) >= n else np.zeros(0, np.int64)


def ngrams(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Start and bucket of every word, word pair, and run of three characters."""
    starts, ends = flat.words(data, offsets)
    words = flat.keys(data, starts, ends - starts)
    pairs = _first_and_next(starts, offsets, 2)
    grams = np.concatenate([words, flat.mix(words[pairs] + flat.mix(words[pairs + 1]))]) if len(pairs) else words
    at = np.concatenate([starts, starts[pairs]])
    letters = np.flatnonzero((data & 0xC0) != 0x80)
    first = _first_and_next(letters, offsets, _CHARS)
    end = np.append(letters, len(data))
    chars = flat.keys(data, letters[first], end[first + _CHARS] - letters[first])
    shift = np.uint64(64 - _BUCKET_BITS)
    return [(at, (grams >> shift).astype(np.int64)), (letters[first], (chars >> shift).astype(np.int64) + (1 << _BUCKET_BITS))]


def scores(model: QualityModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Calibrated probability that each text is good."""
    out = np.zeros(len(offsets) - 1)
    for at, bucket in ngrams(data, offsets):
        text = np.searchsorted(offsets, at, side="right") - 1
        total = np.bincount(text, model.weights[bucket], len(out))
        out += total / np.maximum(np.bincount(text, minlength=len(out)), 1)
    return 1 / (1 + np.exp(-np.clip(model.slope * out + model.offset, -50, 50)))


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Relative frequency of each bucket in each labelled text."""
    for batch in flat.chunks(batches, "text"):
        data, offsets = flat.utf8(batch.column("text"))
        cells, values = [], []
        for at, bucket in ngrams(data, offsets):
            text = np.searchsorted(offsets, at, side="right") - 1
            cell, n = np.unique(text * _BUCKETS + bucket, return_counts=True)
            cells.append(cell)
            values.append(n / np.bincount(text, minlength=batch.num_rows)[cell // _BUCKETS])
        cells, values = np.concatenate(cells), np.concatenate(values)
        order = np.argsort(cells, kind="stable")
        ends = np.searchsorted(cells[order], np.arange(batch.num_rows + 1) * _BUCKETS).astype(np.int32)
        bucket = pa.ListArray.from_arrays(ends, pa.array((cells[order] % _BUCKETS).astype(np.int32)))
        value = pa.ListArray.from_arrays(ends, pa.array(values[order].astype(np.float32)))
        yield pa.RecordBatch.from_arrays([batch.column("good"), batch.column("place"), bucket, value], ["good", "place", "bucket", "value"])


def _descend(rows: np.ndarray, buckets: np.ndarray, values: np.ndarray, good: np.ndarray, steps: int = 150, pull: float = 1e-6) -> np.ndarray:
    """Logistic regression by gradient steps of adaptive size; the last weight is the constant."""
    weights, mean, square = np.zeros(_BUCKETS + 1), np.zeros(_BUCKETS + 1), np.zeros(_BUCKETS + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(rows, values * weights[buckets], len(good)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(margin, -50, 50))) - good
        slope = np.append(np.bincount(buckets, values * error[rows], _BUCKETS), error.sum()) / len(good) + pull * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return weights


def _calibrate(score: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through held-out scores, with smoothed targets."""
    n_good, n_bad = good.sum(), (1 - good).sum()
    target = np.where(good > 0, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    center, spread = (score.mean(), score.std() or 1.0) if len(score) else (0.0, 1.0)
    x = np.stack([(score - center) / spread, np.ones(len(score))])
    line = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(line @ x, -50, 50)))
        line -= np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2), x @ (p - target) + 1e-3 * line)
    return line[0] / spread, line[1] - line[0] * center / spread


def _fit(table: pa.Table) -> pa.Table:
    """The model as one row, or no row unless both labels occur."""
    table = table.sort_by("place").combine_chunks()
    good = table["good"].to_numpy().astype(float)
    if len(np.unique(good)) < 2:
        return pa.table({"weights": pa.array([], pa.binary()), "slope": pa.array([], pa.float64()), "offset": pa.array([], pa.float64())})
    lists = table["bucket"].combine_chunks()
    rows = np.repeat(np.arange(len(good)), lists.value_lengths().to_numpy())
    buckets = lists.flatten().to_numpy().astype(np.int64)
    values = table["value"].combine_chunks().flatten().to_numpy().astype(float)
    held_out = np.arange(len(good)) % 5 == 4
    of_label = [np.flatnonzero(good == label) for label in (0, 1)]
    # Training and calibration both need both labels; the only row of a label serves for both.
    for own in of_label:
        held_out[own[-1]] |= not held_out[own].any()
    trained = ~held_out
    for own in of_label:
        trained[own[0]] |= not trained[own].any()
    train = trained[rows]
    weights = _descend((np.cumsum(trained) - 1)[rows[train]], buckets[train], values[train], good[trained])
    score = np.bincount(rows, values * weights[buckets], len(good))
    slope, offset = _calibrate(score[held_out], good[held_out])
    return pa.table({"weights": [weights[:-1].astype(np.float32).tobytes()], "slope": [slope], "offset": [offset]})


def fit_quality(documents: DataFrame, labels: DataFrame, sample: int = 2000, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> QualityModel | None:
    """Train on at most ``sample`` labelled documents, chosen by a hash of their id.

    Labels other than 0 and 1 are ignored.  The rarer label gets a twentieth of
    the sample at least, if it has as many rows.  Returns None unless both labels
    occur among the documents of the sample.
    Only the finished weights, half a megabyte, come to the Spark driver.
    """
    known = labels.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{label_column}`").cast("int").alias("good")).where("id is not null and good in (0, 1)")
    known = known.withColumn("place", F.xxhash64("id"))
    first = lambda rows, n: rows.orderBy("place", "id").limit(n)
    each = [first(known.where(F.col("good") == label), sample) for label in (0, 1)]
    rank = F.row_number().over(Window.partitionBy("good").orderBy("place", "id"))
    chosen = each[0].unionByName(each[1]).withColumn("later", rank > max(1, sample // 20))
    chosen = chosen.orderBy("later", "place", "id", "good").limit(sample).drop("later")
    texts = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").select("good", "place", "text")
    rows = rows.mapInArrow(_frequencies, "good int, place long, bucket array<int>, value array<float>")
    fitted = rows.groupBy(F.lit("all")).applyInArrow(_fit, "weights binary, slope double, offset double").first()
    return QualityModel(np.frombuffer(fitted.weights, np.float32), fitted.slope, fitted.offset) if fitted else None


def count_texts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The plain counts of each text.

    word_chars: characters in words; n_symbols: characters of ``#*$%&|<>``;
    n_dup_lines: lines with a word that equal an earlier line; n_repeat_words:
    words inside a run of three words that occurs at least twice.
    """
    starts, ends = flat.words(data, offsets)
    word_at = np.searchsorted(starts, offsets)
    letters = (data & 0xC0) != 0x80
    symbols = np.isin(data, np.frombuffer(b"#*$%&|<>", np.uint8))

    def twice(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys occur elsewhere in their text, and which occur earlier in it."""
        keys = flat.mix(keys + flat.mix(text.astype(np.uint64) + np.uint64(1)))
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        any_, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
        later[order[1:]] = same
        any_[order[1:]] = same
        any_[order[:-1]] |= same
        return any_, later

    breaks = np.flatnonzero(data == 10)
    line_start = np.union1d(offsets[:-1][np.diff(offsets) > 0], breaks + 1)
    line_start = line_start[line_start < len(data)]
    line_end = np.minimum(np.append(line_start[1:], len(data)), len(data))
    text = np.searchsorted(offsets, line_start, side="right") - 1
    has_word = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_start, line_end, text = line_start[has_word], line_end[has_word], text[has_word]
    _, again = twice(flat.keys(data, line_start, line_end - line_start - (data[line_end - 1] == 10)), text)

    words = flat.keys(data, starts, ends - starts)
    first = _first_and_next(starts, offsets, 3)
    covered = np.zeros(len(starts) + 2, bool)
    if len(first):
        runs = flat.mix(words[first] + flat.mix(words[first + 1] + flat.mix(words[first + 2])))
        hit = first[twice(runs, np.searchsorted(offsets, starts[first], side="right"))[0]]
        covered[hit] = covered[hit + 1] = covered[hit + 2] = True
    in_words = np.concatenate([[0], np.cumsum(letters & ~flat.is_space(data))])
    return {
        "n_words": np.diff(word_at),
        "word_chars": in_words[offsets[1:]] - in_words[offsets[:-1]],
        "n_symbols": flat.row_sums(symbols, offsets),
        "n_dup_lines": np.bincount(text[again], minlength=len(offsets) - 1),
        "n_repeat_words": flat.row_sums(covered[: len(starts)], word_at),
    }


def judge_quality(
    documents: DataFrame, model: QualityModel | None, text_column: str = "text", min_words: int = 50, max_repeated: float = 0.5, min_probability: float = 0.5, into: str = "quality"
) -> DataFrame:
    """The rows of ``documents`` with a struct ``into``: the counts, ``base_failed``, ``probability`` and ``kept``.

    A document fails the base rules with fewer than ``min_words`` words or with
    more than ``max_repeated`` of them in repeated runs.  It is kept if it passes
    them and the model, if there is one, gives it ``min_probability`` or more.
    A null text has no words.  Rows that repeat an id are judged one by one.
    """

    def judge(text: pa.Array) -> pa.Array:
        parts = []
        for batch in flat.chunks(iter([pa.RecordBatch.from_arrays([text], ["text"])]), "text"):
            data, offsets = flat.utf8(batch.column("text"))
            out = count_texts(data, offsets)
            out["base_failed"] = (out["n_words"] < min_words) | (out["n_repeat_words"] > max_repeated * out["n_words"])
            out["probability"] = scores(model, data, offsets) if model else np.ones(batch.num_rows)
            out["kept"] = ~out["base_failed"] & (out["probability"] >= min_probability)
            parts.append(pa.StructArray.from_arrays([pa.array(v) for v in out.values()], list(out)))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    names = [c.split() for c in f"{_COUNTS}, base_failed boolean, probability double, kept boolean".split(", ")]
    kind = pa.struct([(name, {"long": pa.int64(), "boolean": pa.bool_(), "double": pa.float64()}[of]) for name, of in names])
    judged = F.arrow_udf(judge, ", ".join(" ".join(n) for n in names))
    found = documents.select(F.struct("*").alias("row"), judged(F.col(f"`{text_column}`")).alias("judged"))
    return found.select(*[F.col("row").getField(c).alias(c) for c in documents.columns if c != into], F.col("judged").alias(into))
