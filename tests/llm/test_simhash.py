"""SimHash groups against plain fingerprints and a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from labelflow.llm.components import components
from labelflow.llm.gray_index import linked
from labelflow.llm.simhash import drop_near_duplicates, links, near_duplicate_groups


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(codes: list[int], bits: int) -> list[int]:
    """Smallest index reachable over pairs that differ in at most ``bits`` bits."""
    out = list(range(len(codes)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(codes):
            low = min(out[j] for j, b in enumerate(codes) if (a ^ b).bit_count() <= bits)
            changed |= low < out[i]
            out[i] = min(low, out[i])
    return out


def clustered_codes(n: int) -> list[int]:
    pick = random.Random(2)
    centres = [pick.getrandbits(64) for _ in range(12)]
    flip = lambda code: code ^ sum(1 << b for b in pick.sample(range(64), pick.randrange(5)))
    return list(dict.fromkeys(flip(flip(pick.choice(centres))) for _ in range(n)))


def test_index_equals_all_pairs():
    codes = clustered_codes(400)
    got = linked(np.array(codes, np.uint64), np.zeros(len(codes), np.int64), 3).tolist()
    want = roots(codes, 3)
    assert len(set(zip(got, want, strict=True))) == len(set(got)) == len(set(want))


@pytest.mark.parametrize("share", [20_000, 15])
def test_dealing_by_parts_loses_no_link(spark, share):
    codes = clustered_codes(300)
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    found = links(spark.createDataFrame([(c,) for c in signed], "code long"), 3, share)
    got = {r.node: r.root for r in components(found).collect()}
    got = [got.get(c, c) for c in signed]
    want = roots(codes, 3)
    assert len(set(zip(got, want, strict=True))) == len(set(got)) == len(set(want))


def test_groups_of_documents(spark):
    pick = random.Random(4)
    # Made-up words; copies with a changed word or letter case must group, others not.
    words = ["wort", "mot", "Palabra", "word", "été", "x1", "ñu", "Straße", "the", "of", "a", "b"]
    base = [[pick.choice(words) + str(pick.randrange(99)) for _ in range(400)] for _ in range(6)]
    texts = [" ".join(b) for b in base] + ["\t\n".join(b[:-1] + ["end"]).upper() for b in base[:3]]
    texts += [None, "", " \n", "one", "one", "one two", base[0][0], texts[0], "long " * 30_000]
    rows = spark.createDataFrame([(100 - i, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    got = {r.doc_id: r for r in near_duplicate_groups(rows.repartition(3)).collect()}
    codes = [fingerprint(t) for t in reversed(texts)]
    first = 100 - len(texts) + 1
    want = {first + i: (f"{codes[i]:016x}", first + r) for i, r in enumerate(roots(codes, 3))}
    assert {k: (r.fingerprint, r.component_id) for k, r in got.items()} == want
    kept = drop_near_duplicates(rows.unionByName(rows)).collect()
    assert sorted(r.doc_id for r in kept) == sorted({c for _, c in want.values()})
    assert {r.component_id for r in kept} == {"z"}


def test_rows_without_id_and_empty_table(spark):
    rows = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (7, "x y z"), (None, "x y z")], "doc_id long, text string")
    assert sorted((r.component_id or 0) for r in near_duplicate_groups(rows).collect()) == [0, 0, 7, 7]
    assert sorted((r.doc_id or 0) for r in drop_near_duplicates(rows).collect()) == [0, 7]
    assert near_duplicate_groups(rows.limit(0)).count() == 0


def test_different_texts_without_id_both_stay(spark):
    # Made-up words; both texts have the same 32-bit hash.
    texts = ["06c2abb7 93f1f002 ceec1947 ee863a7c 2584c4a0 a2e4b5ee", "1d46a443 b0749417 6ef7614d 044cfd52 8b1af812 6a8537b9"]
    rows = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    assert sorted(r.text for r in drop_near_duplicates(rows).collect()) == texts


def test_long_chain_is_one_component(spark):
    chain = spark.range(1, 60).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(100, 101)], "a long, b long"))
    got = {r.node: r.root for r in components(chain).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100}
