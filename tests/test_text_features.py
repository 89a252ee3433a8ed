"""Tokens, hashed counts, TF-IDF and naive Bayes against plain-Python versions."""

from __future__ import annotations

import math
import os

import pytest

from labelflow.plans import chinese_mail, mail, reviews, topics
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _english(folder):
    return [r for r in brute.once(brute.table(folder, "mail_lines")) if r["lang"] == "en"]


def test_hashing_tf(spark, folder):
    got = {r["line_id"]: dict(zip(r["buckets"], r["counts"])) for r in mail.hashing_tf_query(spark, folder).collect()}
    want = {r["line_id"]: brute.counts(brute.java_split(r["body"] or "", " ")) for r in _english(folder)}
    assert got == want
    for r in mail.hashing_tf_query(spark, folder).collect():
        assert r["buckets"] == sorted(set(r["buckets"]))


def test_bucket_collisions(spark, folder):
    per = {}
    for r in _english(folder):
        if r["body"] is None:
            continue
        for t in brute.java_split(r["body"], " "):
            d = per.setdefault(brute.bucket(t), {})
            d[t] = d.get(t, 0) + 1
    want = {b: (len(d), sum(d.values())) for b, d in per.items() if len(d) >= 2}
    got = {r["bucket"]: (r["distinct_tokens"], r["occurrences"]) for r in mail.bucket_collisions(spark, folder).collect()}
    assert got == want


def _topic_docs(folder):
    docs = []
    for r in brute.once(brute.table(folder, "topic_lines")):
        f = brute.java_split(r["line"], ",")
        if len(f) < 2 or brute.finite(f[0]) is None:
            continue
        toks = brute.java_split(f[1].lower(), brute.WS)
        side = "train" if brute.unit(r["line_id"]) < 0.8 else "test"
        docs.append((r["line_id"], brute.finite(f[0]), side, brute.counts(toks)))
    return docs


def _idf(docs):
    train = [d for d in docs if d[2] == "train"]
    m = len(train)
    df = {}
    for d in train:
        for b in d[3]:
            df[b] = df.get(b, 0) + 1
    return m, df, {b: math.log((m + 1) / (n + 1)) for b, n in df.items()}


def test_fit_idf_and_weights(spark, folder):
    docs = _topic_docs(folder)
    m, df, idf = _idf(docs)
    got = {r["bucket"]: (r["doc_freq"], r["idf"], r["docs"]) for r in topics.fit_idf_table(spark, folder).collect()}
    assert set(got) == set(idf)
    for b, (n, v, docs_n) in got.items():
        assert n == df[b] and docs_n == m and abs(v - idf[b]) < 1e-12
    unseen = math.log(m + 1)
    weights = {(r["line_id"], r["bucket"]): (r["tf"], r["weight"]) for r in topics.apply_idf_table(spark, folder).collect()}
    want = {(d[0], b): (c, c * idf.get(b, unseen)) for d in docs for b, c in d[3].items()}
    assert set(weights) == set(want)
    for k, (tf, w) in weights.items():
        assert tf == want[k][0] and abs(w - want[k][1]) < 1e-9


def _nb(train, width=25000):
    labels = sorted({d[1] for d in train})
    n = len(train)
    prior, theta, unseen = {}, {}, {}
    for c in labels:
        rows = [d for d in train if d[1] == c]
        prior[c] = math.log((len(rows) + 1) / (n + len(labels)))
        s = {}
        for d in rows:
            for b, v in d[3].items():
                s[b] = s.get(b, 0.0) + v
        total = sum(s.values())
        theta[c] = {b: math.log((v + 1) / (total + width)) for b, v in s.items()}
        unseen[c] = math.log(1 / (total + width))
    return labels, prior, theta, unseen


def _predict(x, model):
    labels, prior, theta, unseen = model
    scores = [(prior[c] + sum(v * theta[c].get(b, unseen[c]) for b, v in x.items()), c) for c in labels]
    best = max(s for s, _ in scores)
    return min(c for s, c in scores if s == best), sorted(s for s, _ in scores)


def test_classify_topics(spark, folder):
    docs = _topic_docs(folder)
    m, _, idf = _idf(docs)
    unseen = math.log(m + 1)
    weighted = [(d[0], d[1], d[2], {b: v * idf.get(b, unseen) for b, v in d[3].items()}) for d in docs]
    model = _nb([d for d in weighted if d[2] == "train"])
    got = {r["line_id"]: (r["label"], r["prediction"]) for r in topics.classify_topics(spark, folder).collect()}
    test = [d for d in weighted if d[2] == "test"]
    assert set(got) == {d[0] for d in test}
    for d in test:
        pred, scores = _predict(d[3], model)
        near_tie = len(scores) > 1 and scores[-1] - scores[-2] < 1e-9
        assert got[d[0]][0] == d[1]
        assert near_tie or got[d[0]][1] == pred
    reloaded = {r["line_id"]: r["prediction"] for r in topics.save_and_load_model(spark, folder).collect()}
    assert reloaded == {k: v[1] for k, v in got.items()}
    confusion = {(r["label"], r["prediction"]): r["lines"] for r in topics.topic_confusion_counts(spark, folder).collect()}
    assert sum(confusion.values()) == len(test)


def test_to_examples_and_tokens(spark, folder):
    docs = {d[0]: d for d in _topic_docs(folder)}
    got = topics.to_examples(spark, folder).collect()
    assert {r["line_id"] for r in got} == set(docs)
    for r in got:
        assert dict(zip(r["buckets"], r["counts"])) == docs[r["line_id"]][3]
        assert r["label"] == docs[r["line_id"]][1]


def test_segmentation(spark, folder):
    words = brute.dictionary(folder)
    stops = brute.stoplist(folder)
    zh = [r for r in brute.once(brute.table(folder, "mail_lines")) if r["lang"] == "zh"]
    got = {r["line_id"]: r["tokens"] for r in chinese_mail.segment_words(spark, folder).collect()}
    want = {r["line_id"]: brute.segment_all(r["body"], words) for r in zh}
    assert got == want
    got = {r["line_id"]: r["tokens"] for r in chinese_mail.remove_stopwords(spark, folder).collect()}
    assert got == {k: [t for t in v if t not in stops] for k, v in want.items()}


def test_segment_mail_corpus(spark, folder):
    words = brute.dictionary(folder)
    stops = brute.stoplist(folder)
    zh = [r for r in brute.once(brute.table(folder, "mail_lines")) if r["lang"] == "zh"]
    want = {}
    for r in zh:
        text = r["body"] or ""
        if r["folder"] == "spam":
            text = text.replace("\uf0b2\t", "")
        want[r["line_id"]] = (r["folder"], [t for t in brute.segment_all(text, words) if t not in stops])
    got = {r["line_id"]: (r["folder"], r["tokens"]) for r in chinese_mail.segment_mail_corpus(spark, folder).collect()}
    assert got == want


def _reviews(folder):
    out = []
    for r in brute.table(folder, "review_lines"):
        f = brute.java_split(r["line"], ",")
        if len(f) == 2:
            out.append((r["line_id"], r["shop_id"], f[0], f[1]))
    return out


def test_review_tokens_and_features(spark, folder):
    words = brute.dictionary(folder)
    stops = brute.stoplist(folder)
    revs = _reviews(folder)
    got = {r["line_id"]: r["tokens"] for r in reviews.filter_token_length(spark, folder).collect()}
    want = {lid: [t for t in brute.segment_all(text, words) if t not in stops] for lid, _, _, text in revs}
    assert got == want
    pos = [r for r in revs if r[2] == "5"]
    neg = sorted([r for r in revs if r[2] in ("1", "2", "3")], key=lambda r: (r[2], r[0]))[: len(pos)]
    kept = {r[0]: (0 if r[2] == "5" else 1, brute.counts(want[r[0]])) for r in pos + neg}
    feats = {r["line_id"]: (r["label"], dict(zip(r["buckets"], r["counts"]))) for r in reviews.sentiment_features(spark, folder).collect()}
    assert feats == kept


def test_sentiment_classifier(spark, folder):
    words = brute.dictionary(folder)
    stops = brute.stoplist(folder)
    revs = _reviews(folder)
    pos = [r for r in revs if r[2] == "5"]
    neg = sorted([r for r in revs if r[2] in ("1", "2", "3")], key=lambda r: (r[2], r[0]))[: len(pos)]
    docs = []
    for r in pos + neg:
        toks = [t for t in brute.segment_all(r[3], words) if t not in stops]
        side = "train" if brute.unit(r[0]) < 0.8 else "test"
        docs.append((r[0], 0.0 if r[2] == "5" else 1.0, side, brute.counts(toks)))
    model = _nb([d for d in docs if d[2] == "train"])
    got = {r["line_id"]: (r["label"], r["prediction"]) for r in reviews.sentiment_classifier(spark, folder).collect()}
    test = [d for d in docs if d[2] == "test"]
    assert set(got) == {d[0] for d in test}
    for d in test:
        pred, scores = _predict(d[3], model)
        assert got[d[0]][0] == d[1]
        assert (len(scores) > 1 and scores[-1] - scores[-2] < 1e-9) or got[d[0]][1] == pred
