"""Hashing expressions: feature buckets and reproducible row splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_NUM_FEATURES = 25000
DEFAULT_SEED = 11


def hash_bucket(c, num_features: int = DEFAULT_NUM_FEATURES) -> Column:
    """Bucket of a token: non-negative remainder of Spark's Murmur3 hash.

    ``F.hash`` on a string is Murmur3-32 with seed 42 over the UTF-8 bytes,
    where each byte after the last whole 4-byte block is mixed as its own
    sign-extended block.  This is the bucket function of the classic
    ``HashingTF``: '' -> 18372, 'cat' -> 2456, 'four' -> 11243 at 25000.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.pmod(F.hash(c), F.lit(num_features)).cast("int")


def split_unit(key, seed: int = DEFAULT_SEED) -> Column:
    """A number in [0, 1) fixed by ``seed`` and ``key``.

    The first eight hex digits of md5('<seed>:<key>') read as an unsigned
    32-bit integer, divided by 2^32.  It depends on nothing but the key, so a
    split made with it does not change with partitioning or reruns.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(2.0**32)


def side_of(unit: Column, weights: Sequence[float], names: Sequence[str]) -> Column:
    """Name of the slice of [0, 1) that ``unit`` falls in.

    Weights are normalised; slice k is [c_k, c_{k+1}) of the cumulative sums.
    """
    if len(weights) != len(names) or not weights:
        raise ValueError("weights and names must be non-empty and of equal length")
    total = float(sum(weights))
    if total <= 0:
        raise ValueError("weights must sum to a positive number")
    bounds = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds, names[:-1]))):
        expr = F.when(unit < F.lit(bound), F.lit(name)).otherwise(expr)
    return expr
