"""Column functions: Java-style splitting, number parsing, hashing, splits."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from labelflow.functions.hashing import hash_bucket, side_of, split_unit
from labelflow.functions.numbers import parse_finite
from labelflow.functions.text import fold_fullwidth, java_split, java_trim
from tests import brute


def test_java_split_matches_java_rules(spark):
    # Leading, inner and trailing separators, empty input, only separators, null.
    cases = ["A  b ", "", "  ", " a", "a", "a b", "a\tb ", None, "x,,", ",x", ",,"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = df.select(java_split(F.col("s"), " ").alias("sp"), java_split(F.col("s"), ",").alias("sc")).collect()
    for c, row in zip(cases, got):
        assert row["sp"] == brute.java_split(c, " "), c
        assert row["sc"] == brute.java_split(c, ","), c
    assert got[0]["sp"] == ["A", "", "b"]
    assert got[1]["sp"] == [""]
    assert got[2]["sp"] == []


def test_java_split_ignores_a_final_line_break_as_end(spark):
    df = spark.createDataFrame([("a  \n",), ("a b\r\n",)], "s string")
    got = [r[0] for r in df.select(java_split(F.col("s"), " ")).collect()]
    assert got == [brute.java_split("a  \n", " "), brute.java_split("a b\r\n", " ")]


def test_whitespace_split(spark):
    cases = ["a\tb  c\n", "x\x0by\fz\r", "  lead", "\t"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = [r[0] for r in df.select(java_split(F.col("s"), r"\s")).collect()]
    assert got == [brute.java_split(c, brute.WS) for c in cases]


def test_parse_finite(spark):
    cases = ["3", " 3 ", "3\r", "-1.5", "+2", ".5", "3.", "1e3", "NaN", "inf", "Infinity", "1.2.3", "a", "", None, "1e400", "0x10", "5d"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = [r[0] for r in df.select(parse_finite("s")).collect()]
    assert got == [brute.finite(c) for c in cases]


def test_hash_bucket_known_values(spark):
    words = ["", "cat", "four", "山水", "hello world", "ab", "abcde", "é", "😀"]
    df = spark.createDataFrame([(w,) for w in words], "t string")
    got = [r[0] for r in df.select(hash_bucket("t")).collect()]
    assert got[:4] == [18372, 2456, 11243, 17932]
    assert got == [brute.bucket(w) for w in words]


def test_split_unit_and_sides(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "k")
    u = split_unit(F.col("k"), 11)
    rows = df.select("k", u.alias("u"), side_of(u, [0.8, 0.2], ["train", "test"]).alias("side")).collect()
    for r in rows:
        assert abs(r["u"] - brute.unit(r["k"])) < 1e-15
        assert r["side"] == ("train" if brute.unit(r["k"]) < 0.8 else "test")
    assert int(spark.range(7, 8).select(split_unit(F.col("id"), 11) * 2**32).first()[0]) == 1938757134
    # The split does not depend on partitioning.
    again = df.repartition(7).select("k", u.alias("u")).collect()
    assert sorted((r["k"], r["u"]) for r in again) == sorted((r["k"], r["u"]) for r in rows)


def test_fold_and_trim(spark):
    df = spark.createDataFrame([("ＱＱ群Ａ１", " \t x \r")], "a string, b string")
    r = df.select(fold_fullwidth("a"), java_trim("b")).first()
    assert r[0] == "QQ群A1"
    assert r[1] == "x"


def test_long_runs_of_separators_split_in_linear_time(spark):
    body = "a" + " " * 100_000 + "b" + " " * 100_000
    df = spark.createDataFrame([(body,), ("a||b||",), ("||",), ("",)], "b string")
    start = time.perf_counter()
    sizes = [r[0] for r in df.select(F.size(java_split("b", " "))).collect()]
    assert sizes == [100_001, 1, 1, 1] and time.perf_counter() - start < 20
    assert [r[0] for r in df.where("length(b) < 9").select(java_split("b", r"\|\|")).collect()] == [["a", "b"], [], [""]]
