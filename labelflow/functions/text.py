"""String expressions with the exact semantics the line formats need.

All functions take and return ``pyspark.sql.Column`` objects, so they run
inside the JVM (whole-stage code generation where Spark supports it).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-width ASCII forms U+FF01..U+FF5E map one-to-one onto U+0021..U+007E.
_FULLWIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F))
_ASCII = "".join(chr(c) for c in range(0x21, 0x7F))
# What ``\\s`` matches.
_SPACE = " \t\n\x0b\f\r"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(c, sep_regex: str) -> Column:
    """Split like Java's ``String.split(regex)``.

    Leading and inner empty pieces are kept, trailing empty pieces are
    dropped, ``''`` gives ``['']`` and a string made only of separators gives
    ``[]``.  ``F.split`` alone keeps trailing empties, so they are cut off:
    before the split where the separator is one character or white space, after
    it otherwise.  Both take time in proportion to the string, however many
    separators follow each other.  Null stays null.
    """
    c = _col(c)
    single = _SPACE if sep_regex == r"\s" else re.sub(r"^\\(?=\W$)|^\\Q(?=.\\E$)|(?<=^\\Q.)\\E$", "", sep_regex)
    if sep_regex == r"\s" or len(single) == 1:
        trimmed = F.rtrim(c, F.lit(single))
        pieces = F.split(trimmed, sep_regex, -1)
        only_separators = trimmed == ""
    else:
        split = F.split(c, sep_regex, -1)
        empty = F.array_position(F.transform(F.reverse(split), lambda p: p != ""), True) - 1
        pieces = F.slice(split, 1, F.size(split) - empty.cast("int"))
        only_separators = empty < 0
    return F.when(c == "", F.array(F.lit(""))).when(only_separators, F.array().cast("array<string>")).otherwise(pieces)


def java_trim(c) -> Column:
    """Java ``String.trim``: strip every character up to U+0020 at both ends."""
    return F.btrim(_col(c), F.lit("".join(map(chr, range(0x21)))))


def fold_fullwidth(c) -> Column:
    """Map full-width ASCII forms (U+FF01..U+FF5E) to their ASCII letters."""
    return F.translate(_col(c), _FULLWIDTH, _ASCII)


def delete_literal(c, literal: str) -> Column:
    """Delete every non-overlapping occurrence of ``literal``."""
    return F.regexp_replace(_col(c), re.escape(literal), "")
