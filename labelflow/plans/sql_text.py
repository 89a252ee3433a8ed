"""SQL fragments for the reference queries that check the jobs in DuckDB.

They restate the line rules in plain SQL (Java-style splitting, finite
number parsing, the md5 split) so that each reference query reads like its
definition.
"""

from __future__ import annotations

WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"


def java_split(expr: str, sep_regex: str, sep_literal: str | None = None) -> str:
    """Java ``String.split`` of ``expr``: trailing empty pieces dropped, '' -> ['']."""
    trimmed = f"regexp_replace({expr}, '(?:{sep_regex})+$', '')"
    if sep_literal is not None:
        parts = f"string_split({trimmed}, '{sep_literal}')"
    else:
        parts = f"string_split_regex({trimmed}, '{sep_regex}')"
    return (
        f"(CASE WHEN {expr} = '' THEN [''] WHEN {trimmed} = '' THEN []::VARCHAR[] "
        f"ELSE {parts} END)"
    )


def finite(expr: str) -> str:
    """A finite decimal number, or NULL; surrounding control/space characters ignored."""
    t = f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def split_unit(key: str, seed: int = 11) -> str:
    """First 8 hex digits of md5('<seed>:<key>') over 2^32."""
    return f"(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0)"


def no_nulls(list_expr: str) -> str:
    return f"(len(list_filter({list_expr}, lambda v: v IS NULL)) = 0)"


# Murmur3-32 (seed 42) of a string's UTF-8 bytes, with every byte after the
# last whole 4-byte block mixed as its own sign-extended block; the bucket is
# the non-negative remainder of the signed hash.  32-bit products are taken in
# 128-bit integers and reduced modulo 2^32.
_M32 = "4294967296"


def _let(expr: str, var: str, body: str) -> str:
    return f"list_transform([{expr}], lambda {var}: {body})[1]"


def _rotl(x: str, r: int) -> str:
    return f"((({x} << {r}) | ({x} >> {32 - r})) & 4294967295)"


def _mul(x: str, c: int) -> str:
    return f"(({x}::HUGEINT * {c}) % {_M32})::BIGINT"


def _mix_k1(k: str) -> str:
    return _let(_mul(k, 0xCC9E2D51), "a", _let(_rotl("a", 15), "b", _mul("b", 0x1B873593)))


def _mix_h1(h: str, k: str) -> str:
    return _let(
        f"xor({h}, {k})", "c",
        _let(_rotl("c", 13), "d", f"((d::HUGEINT * 5 + 3864292196) % {_M32})::BIGINT"),
    )


def _fmix(h: str, n: str) -> str:
    return _let(
        f"xor({h}, {n})", "e",
        _let("xor(e, e >> 16)", "f",
             _let(_mul("f", 0x85EBCA6B), "g",
                  _let("xor(g, g >> 13)", "p",
                       _let(_mul("p", 0xC2B2AE35), "q", "xor(q, q >> 16)")))),
    )


def token_bucket(token: str, width: int = 25000) -> str:
    """SQL for the hash bucket of ``token`` (a string expression)."""
    data = f"list_transform(range(octet_length(encode({token}))), lambda i: ('0x' || substr(hex({token}), 2 * i + 1, 2))::BIGINT)"
    n = "len(bs)"
    aligned = (
        f"list_transform(range({n} // 4), lambda j: bs[4 * j + 1] + (bs[4 * j + 2] << 8)"
        " + (bs[4 * j + 3] << 16) + (bs[4 * j + 4] << 24))"
    )
    tail = f"list_transform(bs[({n} // 4) * 4 + 1:], lambda x: CASE WHEN x > 127 THEN x + 4294967040 ELSE x END)"
    folded = f"list_reduce(list_concat({aligned}, {tail}), lambda h, k: {_mix_h1('h', _mix_k1('k'))}, 42::BIGINT)"
    unsigned = _let(data, "bs", _fmix(folded, n))
    return _let(
        unsigned, "u",
        f"CAST((((u - CASE WHEN u >= 2147483648 THEN 4294967296 ELSE 0 END) % {width}) + {width}) % {width} AS INTEGER)",
    )


# Full-width ASCII forms U+FF01..U+FF5E and their ASCII letters, as SQL literals.
_FULLWIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F)).replace("'", "''")
_ASCII = "".join(chr(c) for c in range(0x21, 0x7F)).replace("'", "''")
_TRIM = "'^[\\x00-\\x20]+|[\\x00-\\x20]+$'"


def fold(expr: str) -> str:
    """Full-width ASCII folded to ASCII, then lower case."""
    return f"lower(translate({expr}, '{_FULLWIDTH}', '{_ASCII}'))"


def segmented_tokens(docs_sql: str, drop_stop_words: bool) -> str:
    """Long tokens ``(line_id, ridx, s, l, tok)`` of ``docs_sql`` rows ``(line_id, text)``.

    Maximal Han or [a-z0-9] runs of the folded text; a Latin/digit run is one
    token; in a Han run every dictionary substring and every Han character
    no found word covers; order by run, start, longer first.
    """
    stop_filter = (
        f"WHERE tok NOT IN (SELECT DISTINCT regexp_replace(token, {_TRIM}, '', 'g') FROM stop_tokens)"
        if drop_stop_words
        else ""
    )
    return f"""
    WITH dict AS (SELECT DISTINCT {fold(f"regexp_replace(word, {_TRIM}, '', 'g')")} AS w FROM seg_words),
    words_in AS (SELECT w FROM dict WHERE w <> ''),
    longest AS (SELECT coalesce(max(length(w)), 1) AS n FROM words_in),
    runs AS (SELECT line_id, unnest(generate_series(1, len(r))) AS ridx, unnest(r) AS run
             FROM (SELECT line_id, regexp_extract_all({fold('text')}, '(\\p{{Han}}+|[a-z0-9]+)') AS r
                   FROM ({docs_sql}) WHERE text IS NOT NULL)),
    pos AS (SELECT line_id, ridx, run, unnest(range(0, length(run))) AS s
            FROM runs WHERE regexp_matches(run, '^\\p{{Han}}')),
    cand AS (SELECT line_id, ridx, run, s,
                    unnest(range(1, least((SELECT n FROM longest), length(run) - s) + 1)) AS l FROM pos),
    found AS (SELECT c.line_id, c.ridx, c.s, c.l, substr(c.run, c.s + 1, c.l) AS tok
              FROM cand c JOIN words_in ON words_in.w = substr(c.run, c.s + 1, c.l)),
    singles AS (SELECT p.line_id, p.ridx, p.s, 1 AS l, substr(p.run, p.s + 1, 1) AS tok FROM pos p
                WHERE NOT EXISTS (SELECT 1 FROM found f WHERE f.line_id = p.line_id AND f.ridx = p.ridx
                                  AND f.s <= p.s AND p.s < f.s + f.l)),
    latin AS (SELECT line_id, ridx, 0 AS s, length(run) AS l, run AS tok
              FROM runs WHERE NOT regexp_matches(run, '^\\p{{Han}}'))
    SELECT * FROM (SELECT * FROM found UNION ALL SELECT * FROM singles UNION ALL SELECT * FROM latin) {stop_filter}"""


def token_lists(docs_sql: str, tokens_sql: str) -> str:
    """``(line_id, tokens)`` for every row of ``docs_sql``; no tokens gives []."""
    return f"""
    SELECT d.line_id,
           coalesce(list(t.tok ORDER BY t.ridx, t.s, t.l DESC) FILTER (WHERE t.tok IS NOT NULL), []::VARCHAR[]) AS tokens
    FROM ({docs_sql}) d LEFT JOIN ({tokens_sql}) t USING (line_id) GROUP BY d.line_id"""
