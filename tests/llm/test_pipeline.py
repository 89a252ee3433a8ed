"""All pipeline stages in a row on a small table."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_pass_on_what_they_keep(spark, tmp_path):
    # Made-up prose, with copies, a passage that two texts share, junk, and rows without text, id or source.
    pick = random.Random(8)
    word = lambda: "".join(pick.choice("aeinrstlo") for _ in range(pick.randrange(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = prose(60)
    texts = [prose(120) for _ in range(40)] + [prose(80) + "\n" + shared, shared + "\n" + prose(80)]
    texts += [texts[0], texts[1], "# " * 90, None, "", "too short"]
    rows = [(None if i == 5 else i, t, None if i % 3 else "web") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(5)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{tmp_path}/{name}"
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == ["doc_id", "text", "source"]
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept["quality rules"]) == {None if i == 5 else i for i in range(44)}
    assert len(kept["near duplicates"]) == 42 and {0, 1} <= set(kept["near duplicates"])
    assert shared not in "".join(kept["repeated passages"].values()) and kept["repeated passages"][7] == texts[7]

    done = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in done} == set(kept["source mix"]) and all(len(r.token_ids) == r.n_tokens > 0 for r in done)
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/none/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/none/labels.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
