"""Jobs that start from text files, on small files written by the tests."""

from __future__ import annotations

import math
import os
import random

from labelflow.plans import mail
from labelflow.plans.cli import main
from tests import brute


def _lay(folder, **texts: str) -> str:
    os.makedirs(folder)
    for name, text in texts.items():
        with open(f"{folder}/{name}.txt", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    return str(folder)


def _name(path: str) -> str:
    return os.path.basename(path).removesuffix(".txt")


def test_spam_filter_on_three_folders(spark, tmp_path):
    # Made-up messages; equal and empty lines are messages of their own.
    normal, spam = ["meet at noon", "report attached", "", "meet at noon"], ["win cash now", "cash prize", "win cash now"]
    inbox = ["cash now", "", "noon report", "unknown words", "cash now"]
    _lay(tmp_path / "mail" / "normal", a="\n".join(normal) + "\n")
    _lay(tmp_path / "mail" / "spam", a=spam[0] + "\n", b="\n".join(spam[1:]))
    _lay(tmp_path / "mail" / "inbox", one="\n".join(inbox) + "\n", two="win\n")
    model, out = str(tmp_path / "model"), str(tmp_path / "out")
    assert main(["filter_spam_in_files", "--input", str(tmp_path / "mail"), "--model", model, "--output", out]) == 0
    rows = [(label, brute.counts(text.split(" "))) for label, texts in ((1.0, normal), (0.0, spam)) for text in texts]
    weights = brute.logistic_descent(rows)[0]
    margin = lambda text: sum(n * weights[b] for b, n in brute.counts(text.split(" ")).items())
    want = {(f, n): float(margin(text) > 0) for f, texts in (("one", inbox), ("two", ["win"])) for n, text in enumerate(texts, 1) if abs(margin(text)) > 1e-9}
    got = {(_name(r["file"]), r["line_no"]): r["prediction"] for r in spark.read.parquet(f"{out}/result").collect()}
    assert len(got) == 6 and {k: got[k] for k in want} == want and set(want.values()) == {0.0, 1.0}
    assert abs(mail.load_linear_model(spark, model).weights - weights).max() < 1e-9
