"""Toxicity scores: held-out accuracy on made-up texts, features by hand, odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from labelflow.llm import flat, toxicity
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def made_up() -> list[tuple]:
    # Made-up syllable words; toxic texts also use words that begin with one of two made-up insults.
    pick = random.Random(2)
    word = lambda: "".join(pick.choice(["ta", "ri", "no", "mel", "su", "pé"]) for _ in range(pick.randrange(1, 5)))
    rows = []
    for i in range(900):
        toxic = i % 6 == 0
        words = [word() for _ in range(pick.randrange(20, 120))]
        for _ in range(5 * toxic):
            words.insert(pick.randrange(len(words)), pick.choice(["Grolvak", "brizzel"]) + word())
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_texts_are_told_apart(spark, made_up):
    table = spark.createDataFrame(made_up, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.where("doc_id % 5 > 0").select("doc_id", "toxic"))
    odd = spark.createDataFrame([(None, None, 0), (5000, "", 0), (5001, "ta " * 100000, 0), (5001, "ta " * 100000, 0)], "doc_id long, text string, toxic int")
    # A column that is already called like the result is replaced.
    scored = toxicity.score_toxicity(table.unionByName(odd).withColumn("toxicity", F.lit("x")), model)
    rows = scored.collect()
    assert len(rows) == 904 and scored.columns == ["doc_id", "text", "toxic", "toxicity"] and all(0 <= r.toxicity <= 1 for r in rows)
    held_out = [r for r in rows if r.doc_id is not None and r.doc_id % 5 == 0]
    assert np.mean([(r.toxicity >= 0.5) == r.toxic for r in held_out]) > 0.97
    assert all(r.toxicity < 0.5 for r in rows if r.doc_id is None or r.doc_id >= 5000)


def test_one_label_or_none_gives_its_share(spark, made_up):
    table = spark.createDataFrame(made_up[:20], "doc_id long, text string, toxic int")
    for labels, share in ((table.where("toxic = 1"), 1.0), (table.limit(0), 0.0), (table.withColumn("toxic", F.lit(7)), 0.0)):
        model = toxicity.fit_toxicity(table, labels)
        assert {r.toxicity for r in toxicity.score_toxicity(table, model).collect()} == {share}
        assert toxicity.score_toxicity(table.limit(0), model).count() == 0


def test_features_by_hand():
    lexicon = toxicity.Lexicon(np.sort(toxicity._packed(["idiot"])), np.array([4.0]))
    texts = ["You IDIOT, go!", "an 1d1ot and idiotic sooo", "", " ,. ", "yes"]
    rows = toxicity.text_features(lexicon, *flat.utf8(pa.array(texts)))
    got = [dict(zip(toxicity.FEATURES, r.tolist(), strict=True)) for r in rows]
    assert (got[0]["insults"], got[0]["insults_near_you"], got[0]["second_person"]) == (1 / 3, 1 / 3, 1 / 3)
    assert (got[0]["capitals"], got[0]["capital_words"], got[0]["exclamations"]) == (6 / 10, 1 / 3, 1 / 3)
    assert (got[1]["insults"], got[1]["disguised_words"], got[1]["disguised_insults"], got[1]["stretched_words"]) == (1 / 5, 1 / 5, 1 / 5, 1 / 5)
    assert not rows[2].any() and got[3]["insults"] == got[4]["insults"] == 0
