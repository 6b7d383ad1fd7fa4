"""DuckDB expressions that restate the library's text rules in plain SQL.

Check queries over the same tables use them to state what a job returns
without Spark.  ``utf8_repair_sql`` decodes a BLOB as UTF-8 and replaces
each maximal ill-formed subsequence with U+FFFD, matching ``decode_utf8``.
"""

from __future__ import annotations

# Well-formed UTF-8 sequences, as uppercase hex byte pairs (Unicode table 3-7).
_C = "[89AB][0-9A-F]"
_VALID = "|".join(
    [
        f"F0(?:9[0-9A-F]|[AB][0-9A-F]){_C}{_C}",
        f"F[1-3]{_C}{_C}{_C}",
        f"F48[0-9A-F]{_C}{_C}",
        f"E0[AB][0-9A-F]{_C}",
        f"E[1-9ABCEF]{_C}{_C}",
        f"ED[89][0-9A-F]{_C}",
        f"(?:C[2-9A-F]|D[0-9A-F]){_C}",
        "[0-7][0-9A-F]",
    ]
)
# Truncated prefixes of well-formed sequences: each is one maximal subpart.
_PREFIX = "|".join(
    [
        f"F0(?:9[0-9A-F]|[AB][0-9A-F]){_C}",
        f"F[1-3]{_C}{_C}",
        f"F48[0-9A-F]{_C}",
        "F0(?:9[0-9A-F]|[AB][0-9A-F])",
        f"F[1-3]{_C}",
        "F48[0-9A-F]",
        "E0[AB][0-9A-F]",
        f"E[1-9ABCEF]{_C}",
        "ED[89][0-9A-F]",
    ]
)
_UNIT = f"(?:{_VALID}|{_PREFIX}|[0-9A-F]{{2}})"


def utf8_repair_sql(col: str) -> str:
    """DuckDB expression: BLOB ``col`` decoded as UTF-8 with U+FFFD for bad bytes."""
    return (
        f"CASE WHEN {col} IS NULL THEN NULL ELSE decode(unhex(array_to_string(list_transform("
        f"regexp_extract_all(hex({col}), '{_UNIT}'), "
        f"lambda u: CASE WHEN regexp_full_match(u, '(?:{_VALID})') THEN u ELSE 'EFBFBD' END), ''))) END"
    )


def tokens_sql(col: str) -> str:
    """DuckDB expression: the token list of the space tokenizer."""
    return (
        f"CASE WHEN {col} IS NULL THEN NULL WHEN {col} = '' THEN [''] "
        f"WHEN rtrim({col}, ' ') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({col}, ' '), ' ') END"
    )
