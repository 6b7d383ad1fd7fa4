"""Column expressions for decoding, line splitting and tokenizing text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python on the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT_CHAR = "\ufffd"
BYTE_ORDER_MARK = "\ufeff"


def decode_utf8(col: Column | str) -> Column:
    """Decode bytes (or a string holding raw bytes) as UTF-8.

    Every maximal ill-formed subsequence becomes U+FFFD; nothing else
    changes, so a byte-order mark, CR, LF and tabs stay.  Null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def tokens(col: Column | str) -> Column:
    """Split text into words the way ``String.split(" ")`` does on the JVM.

    Only U+0020 separates words.  Leading and inner empty tokens are kept,
    trailing ones are dropped, an empty text gives one empty token and a
    text of only spaces gives none.  Null gives null, which explodes to no
    rows.  ``rtrim`` trims U+0020 only, so tabs and no-break spaces stay.
    """
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.rtrim(c)
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def token_count(col: Column | str) -> Column:
    """Number of tokens of ``tokens(col)``; 0 for null."""
    return F.coalesce(F.size(tokens(col)), F.lit(0)).cast("bigint")


def strip_bom(col: Column | str) -> Column:
    """Drop one byte-order mark at the very start of a decoded text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, "^" + BYTE_ORDER_MARK, "")


def split_lines(col: Column | str) -> Column:
    """Split a decoded file body into lines.

    Lines end at CRLF, CR or LF; a final break does not start another line
    and an empty body has no lines.  CRLF and then lone CR are rewritten to
    LF with plain (non-regex) replaces, so the split takes the JVM's
    single-character fast path.
    """
    c = F.col(col) if isinstance(col, str) else col
    lf = F.replace(F.replace(c, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n"))
    body = F.when(lf.endswith("\n"), F.left(lf, F.length(lf) - 1)).otherwise(lf)
    return F.when(c == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))


def replacement_count(col: Column | str) -> Column:
    """Number of U+FFFD characters in a decoded string."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.length(c) - F.length(F.replace(c, F.lit(REPLACEMENT_CHAR), F.lit("")))).cast(
        "bigint"
    )


def decoding_error_count(col: Column | str) -> Column:
    """How many U+FFFD characters decoding ``col`` (bytes) produces.

    A valid U+FFFD already in the bytes is first replaced by an ASCII byte.
    That keeps every sequence boundary where it was, so only the characters
    that decoding adds are counted.
    """
    c = F.col(col) if isinstance(col, str) else col
    raw = c.cast("string")
    masked = F.replace(raw, F.lit(REPLACEMENT_CHAR), F.lit("\u0000"))
    return replacement_count(F.make_valid_utf8(masked))


def file_name(path_col: Column | str) -> Column:
    """The text after the last '/' of a path."""
    c = F.col(path_col) if isinstance(path_col, str) else path_col
    return F.regexp_extract(c, r"([^/]*)$", 1)


def is_hidden_name(path_col: Column | str) -> Column:
    """True for marker and hidden files, whose names start with '_' or '.'."""
    name = file_name(path_col)
    return name.startswith("_") | name.startswith(".")
