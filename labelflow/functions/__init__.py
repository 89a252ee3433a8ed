"""Column expressions shared by the operators."""

from labelflow.functions.text import (
    fold_fullwidth,
    java_split,
    java_trim,
    delete_literal,
)
from labelflow.functions.numbers import parse_finite
from labelflow.functions.hashing import hash_bucket, split_unit, side_of

__all__ = [
    "fold_fullwidth",
    "java_split",
    "java_trim",
    "delete_literal",
    "parse_finite",
    "hash_bucket",
    "split_unit",
    "side_of",
]
