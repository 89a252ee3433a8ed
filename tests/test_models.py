"""Trainers against numpy restatements; scoring paths agree with each other."""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
import pytest

from labelflow.operators import linear
from labelflow.operators.linear import fit_logistic_gd
from labelflow.plans import chinese_mail, districts, mail, vectors
from labelflow.streaming import mail_streams
from tests import brute


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def medium(data_root):
    return os.path.join(data_root, "sf0.01")


def _mail_rows(folder):
    en = [r for r in brute.once(brute.table(folder, "mail_lines")) if r["lang"] == "en"]
    train = [
        (1.0 if r["folder"] == "normal" else 0.0, brute.counts(brute.java_split(r["body"] or "", " ")))
        for r in en
        if r["folder"] in ("normal", "spam")
    ]
    return en, train


@pytest.fixture(scope="module")
def spam_model(small):
    _, train = _mail_rows(small)
    return brute.logistic_descent(train)


def test_fit_logistic_gd_and_loss(spark, small, spam_model):
    w, steps, losses = spam_model
    got = {r["bucket"]: r["weight"] for r in mail.fit_logistic_gd_table(spark, small).collect()}
    assert set(got) == set(np.nonzero(w)[0].tolist())
    for b, v in got.items():
        assert abs(v - w[b]) <= 1e-9 * max(1.0, abs(w[b]))
    hist = {r["iteration"]: r["loss"] for r in mail.logistic_loss_history(spark, small).collect()}
    assert sorted(hist) == list(range(1, steps + 1))
    for t, v in hist.items():
        assert abs(v - losses[t - 1]) < 1e-9


def test_inbox_scoring_paths_agree(spark, small, spam_model):
    w, _, _ = spam_model
    en, _ = _mail_rows(small)
    inbox = [r for r in en if r["folder"] == "inbox"]

    def margin(r):
        return sum(v * w[b] for b, v in brute.counts(brute.java_split(r["body"] or "", " ")).items())

    want = {}
    for r in inbox:
        m = margin(r)
        if abs(m) > 1e-9:
            want[r["line_id"]] = (r["mailbox_id"], 1.0 if m > 0 else 0.0)
    batch = {r["line_id"]: (r["mailbox_id"], r["prediction"]) for r in mail.filter_spam(spark, small).collect()}
    assert set(batch) == {r["line_id"] for r in inbox}
    assert all(batch[k] == v for k, v in want.items())
    loaded = {r["line_id"]: (r["mailbox_id"], r["prediction"]) for r in mail.score_inbox(spark, small).collect()}
    assert loaded == batch
    received = {r["line_id"]: r["received_at"] for r in inbox}
    streamed = mail_streams.score_mail_stream(spark, small).collect()
    assert len(streamed) == len(batch)
    assert {r["line_id"]: (r["mailbox_id"], r["prediction"]) for r in streamed} == batch
    merged = mail.merge_mail_predictions_job(spark, small)
    assert merged.notes["noop"]
    rows = merged.result.collect()
    assert {r["line_id"]: (r["mailbox_id"], r["prediction"]) for r in rows} == batch
    assert {r["line_id"]: r["received_at"] for r in rows} == {k: v.replace(tzinfo=None) for k, v in received.items()}
    rates = {r["mailbox_id"]: (r["inbox_lines"], r["flagged"]) for r in mail.spam_rate_by_mailbox(spark, small).collect()}
    per = {}
    for mb, p in batch.values():
        n, f = per.get(mb, (0, 0))
        per[mb] = (n + 1, f + (1 if p == 0.0 else 0))
    assert rates == per


def test_predict_binary_covers_every_english_line(spark, small, spam_model):
    w, _, _ = spam_model
    en, _ = _mail_rows(small)
    got = {r["line_id"]: (r["probability"], r["prediction"]) for r in mail.predict_binary(spark, small).collect()}
    assert set(got) == {r["line_id"] for r in en}
    for r in en:
        m = sum(v * w[b] for b, v in brute.counts(brute.java_split(r["body"] or "", " ")).items())
        p = 1 / (1 + math.exp(-m))
        assert abs(got[r["line_id"]][0] - p) < 1e-9


def test_evaluate_spam_filter(spark, small):
    en, _ = _mail_rows(small)
    lab = [r for r in en if r["folder"] in ("normal", "spam")]
    train = [
        (1.0 if r["folder"] == "normal" else 0.0, brute.counts(brute.java_split(r["body"] or "", " ")))
        for r in lab
        if brute.unit(r["line_id"]) < 0.8
    ]
    w, _, _ = brute.logistic_descent(train)
    want = {}
    for r in lab:
        if brute.unit(r["line_id"]) >= 0.8:
            y = 1.0 if r["folder"] == "normal" else 0.0
            m = sum(v * w[b] for b, v in brute.counts(brute.java_split(r["body"] or "", " ")).items())
            n, c = want.get(y, (0, 0))
            want[y] = (n + 1, c + (1 if (1.0 if m > 0 else 0.0) == y else 0))
    got = {r["label"]: (r["test_rows"], r["correct"]) for r in mail.evaluate_spam_filter(spark, small).collect()}
    assert got == want


def test_recruitment_filter(spark, small):
    words = brute.dictionary(small)
    stops = brute.stoplist(small)
    zh = [r for r in brute.once(brute.table(small, "mail_lines")) if r["lang"] == "zh"]

    def feats(text):
        return brute.counts([t for t in brute.segment_all(text, words) if t not in stops])

    train = []
    for r in zh:
        body = r["body"] or ""
        if r["folder"] == "spam":
            train.append((1.0, feats(body.replace("\t", ""))))
        elif r["folder"] == "normal":
            train.extend((0.0, feats(f)) for f in brute.java_split(body, " "))
    w, _, _ = brute.logistic_descent(train)
    got = {r["line_id"]: (r["prediction"], r["verdict"]) for r in chinese_mail.filter_segmented_mail(spark, small).collect()}
    inbox = [r for r in zh if r["folder"] == "inbox"]
    assert set(got) == {r["line_id"] for r in inbox}
    for r in inbox:
        m = sum(v * w[b] for b, v in feats(r["body"] or "").items())
        if abs(m) > 1e-9:
            p = 1.0 if m > 0 else 0.0
            assert got[r["line_id"]] == (p, "recruitment" if p == 1.0 else "normal")


def _scaled(folder):
    out = []
    for r in brute.once(brute.table(folder, "vector_lines")):
        if r["dataset"] != "scaled":
            continue
        f = brute.java_split(r["line"], ",")
        if len(f) != 2:
            continue
        xs = [brute.finite(p) for p in brute.java_split(f[1], " ")]
        y = brute.finite(f[0])
        if y is None or len(xs) != 8 or any(x is None for x in xs):
            continue
        out.append((r["line_id"], y, xs))
    return out


def test_least_squares_descent(spark, medium):
    rows = _scaled(medium)
    x = np.array([r[2] for r in rows])
    y = np.array([r[1] for r in rows])
    w = np.zeros(8)
    steps = 0
    for t in range(1, 101):
        g = ((x @ w - y) @ x) / len(y)
        new = w - g / math.sqrt(t)
        delta = new - w
        w = new
        steps = t
        if t > 1 and np.linalg.norm(delta) < 1e-3 * max(np.linalg.norm(w), 1.0):
            break
    got = vectors.fit_linear_gd_table(spark, medium).collect()
    assert [r["feature"] for r in got] == list(range(8))
    assert all(r["iterations"] == steps for r in got)
    assert np.allclose([r["weight"] for r in got], w, rtol=1e-9, atol=1e-12)
    mse = float(np.mean((y - x @ w) ** 2))
    assert abs(vectors.regression_error(spark, medium).first()["mse"] - mse) < 1e-9
    pred = {r["line_id"]: r["prediction"] for r in vectors.predict_linear_all(spark, medium).collect()}
    assert all(abs(pred[lid] - float(np.dot(xs, w))) < 1e-9 for lid, _, xs in rows)


def test_price_model_worked_example(spark):
    from labelflow.operators.linear import fit_linear_gd

    df = spark.createDataFrame([(5.0, [1.0, 1.0]), (8.0, [1.0, 2.0]), (7.0, [2.0, 1.0])], "label double, features array<double>")
    model = fit_linear_gd(df, 2, iterations=2, step=0.1, early_stop=False)
    assert np.allclose(model.weights, [1.299122, 1.355240], atol=1e-6)


def _districts(folder):
    rows = brute.once(brute.table(folder, "district_stats"), "district_id")
    feats = districts.FEATURES
    keep = [r for r in rows if r["murder"] is not None and all(r[f] is not None for f in feats)]
    x = np.array([[float(r[f]) for f in feats] for r in keep])
    y = np.array([float(r["murder"]) for r in keep])
    return keep, x, y


def test_regress_table_near_exact_minimiser(spark, medium):
    keep, x, y = _districts(medium)
    w, b = brute.elastic_net_exact(x, y, 0.3, 0.8)
    best = math.sqrt(float(np.mean((y - x @ w - b) ** 2)))
    out = districts.regress_table_job(spark, medium)
    rmse = out.tables["metrics"].first()["rmse"]
    assert rmse <= 1.02 * best
    assert out.result.count() == len(keep)


def test_fit_elastic_net_objective(spark, medium):
    keep, x, y = _districts(medium)
    w, b = brute.elastic_net_exact(x, y, 0.3, 0.8)
    sx, sy = x.std(axis=0), y.std()

    def objective(coef, icpt):
        r = (y - x @ coef - icpt) / sy
        v = coef * sx / sy
        return float(r @ r) / (2 * len(y)) + 0.3 / sy * (0.8 * np.abs(v).sum() + 0.2 * (v @ v) / 2)

    got = {r["feature"]: r["coefficient"] for r in districts.fit_elastic_net_table(spark, medium).collect()}
    coef = np.array([got[f] for f in districts.FEATURES])
    assert objective(coef, got["(intercept)"]) <= objective(w, b) * (1 + 1e-4)


def test_spam_filter_quality(spark, small):
    en, _ = _mail_rows(small)
    lab = [r for r in en if r["folder"] in ("normal", "spam")]
    train = [
        (1.0 if r["folder"] == "normal" else 0.0, brute.counts(brute.java_split(r["body"] or "", " ")))
        for r in lab
        if brute.unit(r["line_id"]) < 0.8
    ]
    w, _, _ = brute.logistic_descent(train)
    pairs = []
    for r in lab:
        if brute.unit(r["line_id"]) >= 0.8:
            m = sum(v * w[b] for b, v in brute.counts(brute.java_split(r["body"] or "", " ")).items())
            pairs.append((1.0 if r["folder"] == "normal" else 0.0, 1.0 if m > 0 else 0.0))
    got = {r["label"]: r for r in mail.spam_filter_quality(spark, small).collect()}
    for c in (0.0, 1.0):
        tp = sum(1 for y, p in pairs if y == c and p == c)
        pred = sum(1 for _, p in pairs if p == c)
        sup = sum(1 for y, _ in pairs if y == c)
        assert got[c]["support"] == sup
        assert got[c]["precision"] == (tp / pred if pred else None)
        assert got[c]["recall"] == (tp / sup if sup else None)


def test_logistic_training_counts_documents_without_features(spark):
    rows = spark.createDataFrame([(1, 1), (2, 0)], "id long, label int")
    features = spark.createDataFrame([(1, 0, 2.0), (1, 1, None), (2, None, None)], "id long, bucket int, value double")
    # At weight 0 the only gradient is (0.5 - 1) * 2, over two documents.
    assert fit_logistic_gd(rows, features, 2, iterations=1).weights.tolist() == [0.5, 0.0]
    assert fit_logistic_gd(rows, features.limit(0), 2, iterations=1).weights.tolist() == [0.0, 0.0]


def test_logistic_training_takes_vectors(spark):
    rows = spark.createDataFrame([(1, 1.0), (2, 0.0), (3, 1.0)], "id long, label double")
    vectors = spark.createDataFrame(
        [(1, 1.0, [(0, 2.0), (1, 1.0)]), (2, 0.0, [(1, 3.0)]), (3, 1.0, [])],
        "id long, label double, features array<struct<bucket:int,value:double>>",
    )
    long = vectors.selectExpr("id", "label", "inline_outer(features)")
    packed, grouped = (fit_logistic_gd(rows, x, 2, iterations=5) for x in (vectors, long))
    assert packed.weights.tolist() == grouped.weights.tolist() and packed.loss_history == grouped.loss_history


def test_training_documents_are_packed_small_and_exact():
    documents = [[(7, 1.0), (24_999, 255.0)], [(3, 2.0)]] * 3_000
    wide = [[(70_000, 256.0), (5, 0.5)], [(65_535, -1.0)]]

    def packed(rows):
        kind = pa.list_(pa.struct([("bucket", pa.int32()), ("value", pa.float64())]))
        features = pa.array([[{"bucket": b, "value": v} for b, v in row] for row in rows], kind)
        batch = pa.RecordBatch.from_arrays([pa.array([i % 2.0 for i in range(len(rows))]), features], ["y", "features"])
        return [row for out in linear._pack([batch]) for row in zip(*out.columns)]

    for rows in (documents, wide):
        arrays = [linear._unpack(row) for row in packed(rows)]
        y, sizes, bucket, value = (np.concatenate(x) for x in zip(*arrays))
        assert y.tolist() == [i % 2.0 for i in range(len(rows))] and sizes.tolist() == [len(row) for row in rows]
        assert list(zip(bucket.tolist(), value.tolist())) == [entry for row in rows for entry in row]
    assert sum(len(row[2].as_py()) + len(row[3].as_py()) for row in packed(documents)) == 3 * 9_000
