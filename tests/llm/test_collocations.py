"""Phrases and their scores against counting every run of words in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from labelflow.llm import collocations
from labelflow.session import scratch_path

CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows: list[tuple], min_count: int, longest: int, limit: int) -> list[tuple]:
    """The same result from a count of every phrase."""
    count, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(CAPITALS)):
            own = tuple(re.findall(r"[^ \t]+", piece))
            words[lang or "und"] += len(own)
            count[lang or "und"].update(own[i : i + n] for n in range(1, longest + 1) for i in range(len(own) - n + 1))
    out = []
    for lang, f in count.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {q[i : i + n] for q, b in frequent.items() for n in range(2, len(q)) for i in range(len(q) - n + 1) if b >= f[q[i : i + n]]}
        best = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * words[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(best)[:limit])]
    return sorted(out)


def made_up_texts(n: int) -> list[tuple]:
    pick = random.Random(7)
    words = ["of", "the", "OF", "New", "york", "city", "hall", "été", "ÉTÉ", "a", "b\x85c", " "]
    signs = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b", "?!"]
    text = lambda size: "".join(pick.choice(words) + pick.choice(signs) for _ in range(size))
    fixed = "in the city of new york hall. "
    return [(pick.choice(["en", "fr", None, "und", ""]), text(pick.randrange(40)) + fixed * pick.randrange(3)) for _ in range(n)]


def test_phrases_equal_counting_everything(spark):
    rows = [*made_up_texts(400), ("en", None), ("en", ""), ("en", "," * 50), ("fr", "la la la " * 3000), ("new", "york"), *[("xx", "a b c d e f g")] * 12]
    table = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, n int").repartition(6)
    # The empty language and the missing one differ here, unlike in the plain version.
    want = plain_collocations([("empty" if lang == "" else lang, text) for lang, text in rows], 10, 5, 40)
    want = sorted(("" if r[0] == "empty" else r[0], *r[1:]) for r in want)
    assert sorted(tuple(r) for r in collocations.find_collocations(table, 10, 5, 40).collect()) == want
    assert {r[0] for r in want} == {"en", "fr", "und", "", "xx"}


def test_short_phrases_and_no_rows(spark):
    rows = [("en" if lang == "" else lang, text) for lang, text in made_up_texts(60)]
    table = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(tuple(r) for r in collocations.find_collocations(table, 3, 2, 1000).collect()) == plain_collocations(rows, 3, 2, 1000)
    assert collocations.find_collocations(table.limit(0)).collect() == []


def test_products_beyond_64_bits_stay_exact(spark):
    score = lambda a, n, left, right: spark.createDataFrame([(a, n, left, right)], "a long, words long, l long, r long").select(collocations.association("a", "words", "l", "r")).first()[0]
    a, n, left, right = 10**12 + 7, 9 * 10**13 + 1, 10**12 + 9, 3 * 10**12 + 1
    assert score(a, n, left, right) == 1000 * a * n // (left * right)
    assert score(2, 3, 6000, 1) == 1 and score(2, 3, 6001, 1) == 0


def test_languages_with_similar_names_are_kept_apart(spark):
    names = ["en", "es", "et", "fr", "fs"]
    rows = [(lang, f"x{a} y{b} x{a} y{b}") for lang in names for a in "nst" for b in "rst"]
    table = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(tuple(r) for r in collocations.find_collocations(table, 2, 5, 100).collect()) == plain_collocations(rows, 2, 5, 100)


def test_runs_with_a_rare_triple_are_not_stored(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(collocations, "scratch_path", lambda spark, name: stored.append(scratch_path(spark, name)) or stored[-1])
    # Every pair of the ten words comes often, every triple once, but for one line that repeats.
    rows = [("en", f"{a} {b} {c}") for a in "abcdefghij" for b in "abcdefghij" for c in "abcdefghij"] + [("en", "k l m n o p")] * 9
    found = collocations.find_collocations(spark.createDataFrame(rows, "lang string, text string"), 9, 5, 1000)
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations(rows, 9, 5, 1000)
    edges = next(path for path in stored if "/phrase-edges-" in path)
    assert {r.phrase for r in spark.read.parquet(edges).where("size > 2").collect()} == {"k l m n o", "l m n o p", "m n o p", "n o p"}
