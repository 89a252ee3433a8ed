"""Spelling variants against a comparison of all words with all others."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from labelflow.llm import spelling
from pyspark.sql import functions as F


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def plain_groups(words: list[str | None], min_letters: int, min_count: int, dominance: int) -> set[tuple]:
    """The same result by comparing every pair of words."""
    n = {w: c for w, c in Counter(w for w in words if w is not None and len(w) >= min_letters).items() if c >= min_count}
    near = {w: [v for v in n if one_edit_apart(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= dominance * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, n[w], len(near[w]), form.get(w), n[form[w]] if w in form else None, root(w)) for w in n}


@pytest.fixture(scope="module")
def words() -> list[str | None]:
    # Made-up words over few letters, so that many are one edit apart; the counts form chains of forms.
    pick = random.Random(5)
    stems = ["".join(pick.choice("abéz") for _ in range(pick.randrange(1, 7))) for _ in range(400)]
    chain = [("abcdefgh", 1000), ("abcdefg", 190), ("abcdef", 30), ("abcde", 5), ("x" * 3000, 6), ("x" * 2999 + "y", 30)]
    return [w for w in stems for _ in range(pick.choice([1, 2, 9, 60]))] + [w for w, n in chain for _ in range(n)] + [None, None, ""]


@pytest.mark.parametrize("symbols", [1, 3, 8])
def test_groups_equal_comparing_all_pairs(spark, words, symbols):
    table = spark.createDataFrame([(w, "x") for w in words], "word string, n string").repartition(5)
    found = [tuple(r) for r in spelling.group_spellings(table, 3, 2, 5, symbols).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_groups(words, 3, 2, 5)
    assert ("abcde", 5, 1, "abcdef", 30, "abcdefgh") in found


def test_no_words_give_no_groups(spark):
    assert spelling.group_spellings(spark.createDataFrame([], "word string")).collect() == []
    with pytest.raises(ValueError, match="dominance"):
        spelling.group_spellings(spark.createDataFrame([], "word string"), dominance=1)


def test_neighbourhood_is_complete(spark):
    # Each word is found from the other one, whichever letters share a symbol.
    import pyarrow as pa

    pairs = [("banana", "banan"), ("banana", "bananas"), ("banana", "bxnana"), ("banana", "abanana"), ("a", "")]
    for a, b in pairs:
        keys = spelling.neighbours(pa.array([a]), 4)[1].tolist()
        assert spelling.neighbours(pa.array([b]), 10**6)[1].size > 0
        assert len(keys) == len(set(keys)) and int(spelling._Reduced(pa.array([b]), 4).key.view("int64")[0]) in keys


def test_letter_runs(spark):
    rows = spark.createDataFrame([("École d'ÉTÉ, x2y Straße",), ("",), (None,)], "text string")
    assert [r[0] for r in rows.select(spelling.letter_runs(F.col("text"))).collect()] == [["École", "d", "ÉtÉ", "x", "y", "straße"], [], []]
