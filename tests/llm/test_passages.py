"""Removal of repeated passages against a count of all strings of the given length."""

from __future__ import annotations

import random
import uuid
from collections import Counter

import numpy as np
import pytest
from labelflow.llm import passages
from labelflow.llm.passages import remove_repeated_passages
from labelflow.llm.suffix_sort import repeated

SCHEMA = "doc_id long, text string, n_bytes string"


def expected(texts: list[str | None], length: int) -> list[tuple[int, int, int, bytes]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        runs = int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])).sum()) if len(d) else 0
        out.append((len(d), int(gone.sum()), runs, bytes(b for b, g in zip(d, gone, strict=False) if not g)))
    return out


def odd_texts() -> list[str | None]:
    # Made-up letters: a small alphabet, so that strings repeat with many different surroundings.
    pick = random.Random(5)
    letters = lambda n: "".join(pick.choice("abcdé \n") for _ in range(n))
    shared = [letters(n) for n in (30, 45, 60, 200)]
    texts = [letters(pick.randrange(120)) + pick.choice(shared)[pick.randrange(9) :] + letters(pick.randrange(90)) + pick.choice(shared) for _ in range(60)]
    return [None, "", "a" * 25, "ab" * 300, "x", *texts, *texts[:3], letters(3000) + shared[3] + shared[3]]


@pytest.mark.parametrize(("length", "per_group"), [(24, 8000), (24, 3), (40, 8000)])
def test_equals_a_count_of_all_strings(spark, length, per_group):
    texts = odd_texts()
    rows = spark.createDataFrame([(i if i % 7 else None, t, "own") for i, t in enumerate(texts)], SCHEMA)
    got = remove_repeated_passages(rows.repartition(5), length, per_group=per_group).collect()
    assert {r.n_bytes for r in got} == {"own"}
    found = Counter((r.doc_id, *r.passages[:3], bytes(r.passages.kept)) for r in got)
    assert found == Counter((i if i % 7 else None, *e) for i, e in enumerate(expected(texts, length)))


def test_row_repeated_with_its_id_goes_whole(spark):
    text = "".join(chr(97 + i * i % 23) for i in range(60))
    got = remove_repeated_passages(spark.createDataFrame([(1, text, None), (1, text, None), (2, text[:20], None)], SCHEMA), 24).collect()
    assert sorted((r.doc_id, r.passages.n_removed) for r in got) == [(1, 60), (1, 60), (2, 0)]


def test_passage_of_one_text_is_not_cut_out_of_another(spark):
    # Made-up words; the first two texts have the same 32-bit hash and only the first shares a passage.
    texts = ["06c2abb7 93f1f002 ceec1947 ee863a7c 2584c4a0 a2e4b5ee", "1d46a443 b0749417 6ef7614d 044cfd52 8b1af812 6a8537b9"]
    texts.append(texts[0][10:45])
    got = remove_repeated_passages(spark.createDataFrame([(None, t, None) for t in texts], SCHEMA), 24).collect()
    assert {r.text: r.passages.n_removed for r in got} == dict(zip(texts, (35, 0, 35), strict=True))


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_suffixes_repeat_only_inside_their_group():
    pick = np.random.default_rng(3)
    data = pick.integers(97, 99, 2000).astype(np.uint8)
    starts, groups = pick.permutation(1900), np.sort(pick.integers(0, 40, 1900))
    strings = [(int(g), data[s : s + 9].tobytes()) for g, s in zip(groups, starts, strict=True)]
    seen = Counter(strings)
    assert repeated(data, starts, groups, 9).tolist() == [seen[s] > 1 for s in strings]


def test_common_passage_is_sorted_in_small_groups(spark, monkeypatch, tmp_path):
    # Made-up letters: one passage between texts that differ, as a licence or a cookie notice is.
    pick = random.Random(8)
    letters = lambda n: "".join(pick.choice("abcdefgh ") for _ in range(n))
    passage = letters(60)
    texts = [letters(40) + passage + letters(40) for _ in range(400)]
    plain = passages._sort

    def noted(length):
        def find(table):
            (tmp_path / f"{table.num_rows}-{uuid.uuid4().hex}").touch()
            return plain(length)(table)

        return find

    monkeypatch.setattr(passages, "_sort", noted)
    rows = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    got = remove_repeated_passages(rows, 24, per_group=20).collect()
    assert {(r.doc_id, *r.passages[:3], bytes(r.passages.kept)) for r in got} == {(i, *e) for i, e in enumerate(expected(texts, 24))}
    assert max(int(f.name.split("-")[0]) for f in tmp_path.iterdir()) < 200
