"""Readers for the raw line tables and the text-file round trip."""

from labelflow.sources.tables import read_table, once_per_key
from labelflow.sources.parsers import (
    parse_vector_lines,
    parse_libsvm_lines,
    parse_rated_reviews,
    parse_topic_lines,
    VECTOR_DIALECTS,
)

__all__ = [
    "read_table",
    "once_per_key",
    "parse_vector_lines",
    "parse_libsvm_lines",
    "parse_rated_reviews",
    "parse_topic_lines",
    "VECTOR_DIALECTS",
]
