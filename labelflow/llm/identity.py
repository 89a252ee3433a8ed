"""Telling rows apart that share an id or have none."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def digest(*columns: Column) -> tuple[Column, Column]:
    """Two 64-bit hashes of the columns with different seeds: 128 bits, so that different rows do not meet by chance."""
    return F.xxhash64(F.lit(1), *columns), F.xxhash64(F.lit(2), *columns)
