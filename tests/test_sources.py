"""Reading plain text files and parsing dense lines built by the tests."""

from __future__ import annotations

import os
from labelflow.sources.parsers import parse_vector_lines


def test_dense_dialects_and_quarantine(spark):
    rows = [
        (1, "classes", "0,1 2 3"),
        (2, "classes", "0,1 2 3\r"),
        (3, "classes", "5,a,b"),
        (4, "classes", "1,1  2 3"),
        (5, "prices", "7|1,"),
        (6, "prices", "11.25|0,3.75"),
        (7, "scaled", "1,NaN 1 1 1 1 1 1 1"),
        (8, "scaled", "2.5,1 2 3 4 5 6 7 8 "),
        (9, "other", "1,2"),
        (10, "classes", ""),
    ]
    df = spark.createDataFrame(rows, "line_id long, dataset string, line string")
    valid, rejected = parse_vector_lines(df)
    got = {r["line_id"]: (r["label"], r["features"]) for r in valid.collect()}
    assert got == {
        1: (0.0, [1.0, 2.0, 3.0]),
        2: (0.0, [1.0, 2.0, 3.0]),
        6: (11.25, [0.0, 3.75]),
        8: (2.5, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0]),
    }
    reasons = {r["line_id"]: r["reason"] for r in rejected.collect()}
    assert set(reasons) == {3, 4, 5, 7, 9, 10}
    assert reasons[9] == "unknown dataset" and reasons[3] == "field count"
