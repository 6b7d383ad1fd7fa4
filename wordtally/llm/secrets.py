"""Find credentials in documents, with built-in functions only.

Three patterns find assigned passwords and tokens, cloud access keys and long hex
strings.  Other long strings are judged by how random they look: a window slides
over each one while the counts of its characters are kept up to date, and the
highest Shannon entropy of any window is compared with a threshold for the
string's class of characters.  Strings on an allow-list are never reported so.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_CHARACTERS = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"

WINDOW = 20
#: Character classes of candidates, and the bits per character from which a window looks random.
ENTROPY_CLASSES = {r"^[0-9a-fA-F]+$": 3.0, r"^[A-Za-z0-9+/_=-]+$": 3.9}
#: A shorter string has fewer windows, and its best one is less random: so much less per character missing.
FULL_LENGTH, LESS_PER_CHARACTER = 40, 0.015
#: Candidates that look random but are no secrets: words and names without digits, UUIDs, dated or numbered names,
#: and runs of the alphabet.
ALLOWED = [
    r"^[A-Za-z+/_=-]+$",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    # Possessive repeats, since the matcher would otherwise keep a stack frame for every part of a long string.
    r"^(?:[A-Za-z]++|[0-9]++)(?:[/_=-](?:[A-Za-z]++|[0-9]++))*+$",
    r"(?i)example|abcdefghij|0123456789",
]

KINDS = ["assign", "access", "hex", "entropy"]
BASE_KINDS = KINDS[:3]


SPANS = "array<struct<start:bigint,end:bigint,value:string>>"


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element of an array of BIGINT combined with all before it, in steps that double how far back they reach."""
    steps = F.lit([1 << k for k in range(31)])
    further = lambda found, step: F.when(
        F.size(found) > step, F.transform(found, lambda v, i: F.coalesce(combine(v, F.get(found, i - step)), v))
    ).otherwise(found)
    return F.aggregate(steps, values, further)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _found(text: Column, pattern: str, group: int = 0, length: Callable[[Column], Column] = F.length) -> Column:
    """All matches as (start, end, value), in code points or another unit of length; value is the given group."""
    parts = F.filter(
        F.arrays_zip(
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
            F.split(text, pattern, -1).alias("before"),
        ),
        lambda p: p.match.isNotNull(),
    )
    size = lambda value: length(value).cast("bigint")

    def placed(parts: Column) -> Column:
        ends = running(F.transform(parts, lambda p: size(p.before) + size(p.match)), lambda a, b: a + b)
        return F.zip_with(parts, ends, lambda p, end: F.struct(
            (end - size(p.match)).alias("start"), end.alias("end"), p.value.alias("value")))

    return F.when(text.rlike(pattern), _with(parts, placed)).otherwise(F.array().cast(SPANS))


def highest_entropy(value: Column, enough: Column | float = float("inf")) -> Column:
    """Bits per character of the most random window of WINDOW characters (ASCII, at least WINDOW of them).

    Windows after the first with `enough` bits are not looked at.
    """
    full = F.log2(F.lit(float(WINDOW)))
    characters = F.filter(F.split(value, ""), lambda c: c != "")
    weights = [n * log2(n) if n else 0.0 for n in range(WINDOW + 1)]
    gain = F.lit([more - less for less, more in zip(weights, weights[1:])])
    one_more = lambda text, c: F.get(gain, F.length(text) - F.length(F.replace(text, c, F.lit(""))))

    def slide(state: Column, enters: Column) -> Column:
        """Adjust the sum of n * log2(n) over all characters' counts n by the two counts that change."""
        leaves = F.substr(state.window, F.lit(1), F.lit(1))
        moved = lambda rest: F.struct(
            F.concat(rest, enters).alias("window"), (state.total + one_more(rest, enters) - one_more(rest, leaves)).alias("total")
        )
        least = lambda now: F.when(now.window.startswith(" "), state.least).otherwise(F.least(state.least, now.total))
        slid = _with(_with(F.substr(state.window, F.lit(2)), moved), lambda now: F.struct(
            now.window.alias("window"), now.total.alias("total"), least(now).alias("least"), state.enough.alias("enough")))
        return F.when(state.least <= state.enough, state).otherwise(slid)

    # The first window holds blanks, which no candidate does.
    start = F.struct(
        F.lit(" " * WINDOW).alias("window"), F.lit(weights[-1]).alias("total"),
        F.lit(float("inf")).alias("least"), ((full - enough) * WINDOW).alias("enough"),
    )
    return full - F.aggregate(characters, start, slide, lambda state: state.least) / WINDOW


def _looks_random(span: Column) -> Column:
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | span.value.rlike(pattern)
    bits = F.lit(None).cast("double")
    for pattern, least in reversed(ENTROPY_CLASSES.items()):
        bits = F.when(span.value.rlike(pattern), least).otherwise(bits)
    bits = bits - LESS_PER_CHARACTER * F.greatest(FULL_LENGTH - F.length(span.value), F.lit(0))
    return ~allowed & (highest_entropy(span.value, bits) >= bits)


def _spans(text: Column, length: Callable[[Column], Column] = F.length) -> Column:
    """All secrets as (start, rank of the kind, end), in that order."""
    found = {
        "assign": F.filter(_found(text, ASSIGN, 2, length), lambda s: F.length(s.value) >= ASSIGNED_CHARACTERS),
        "access": _found(text, ACCESS, length=length),
        "hex": _found(text, HEX, length=length),
        "entropy": F.filter(_found(text, CANDIDATE, length=length), _looks_random),
    }

    def ranked(rank: int, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s.start.alias("start"), F.lit(rank).alias("rank"), s.end.alias("end")))

    return F.array_sort(F.concat(*[ranked(KINDS.index(kind), spans) for kind, spans in found.items()]))


def with_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add a column with the secrets of each whole text: an array of (start, kind, end), in order of start and kind.

    Positions count code points, and end is exclusive.  Matches of one kind do not overlap, those of different
    kinds may.  A null or empty text has none, and a repeated row repeats its result.  An older column called `into` is
    replaced.
    """
    kinds = F.array(*map(F.lit, KINDS))
    named = lambda s: F.struct(s.start.alias("start"), F.get(kinds, s["rank"]).alias("kind"), s.end.alias("end"))
    return docs.drop(into).withColumn(into, F.transform(_spans(F.coalesce(F.col(text), F.lit(""))), named))


def redact(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every secret, or run of overlapping secrets, by `mask`; rows and columns stay as they are.

    A text without secrets, null included, is unchanged.
    """
    # Cutting a string counts its characters from the start each time; bytes are cut where they are.
    binary = lambda value: F.encode(F.lit(value), "UTF-8")

    def masked(data: Column, spans: Column) -> Column:
        """The texts between secrets, each followed by the mask, and what comes after the last one."""
        reached = running(F.transform(spans, lambda s: s.end), F.greatest)
        cuts = F.zip_with(spans, F.concat(F.array(F.lit(0).cast("bigint")), reached), lambda s, at: F.struct(at.alias("at"), s.start.alias("start")))
        pieces = lambda cuts: F.transform(cuts, lambda c: F.when(c.start.isNull(), F.substr(data, c.at + 1)).when(
            (c.start >= c.at) & ((c.start > 0) | (c.at == 0)), F.concat(F.substr(data, c.at + 1, c.start - c.at), binary(mask))
        ).otherwise(binary("")))
        return F.array_join(F.transform(_with(cuts, pieces), lambda piece: F.decode(piece, "UTF-8")), "")

    found = _spans(F.coalesce(F.col(text), F.lit("")), F.octet_length)
    with_spans = docs.withColumn("_secrets", found)
    clean = _with(F.encode(F.col(text), "UTF-8"), lambda data: _with(F.col("_secrets"), lambda spans: masked(data, spans)))
    return with_spans.withColumn(text, F.when(F.size("_secrets") > 0, clean).otherwise(F.col(text))).drop("_secrets")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many secrets of each fixed kind it holds, a digest of where, and all spans as text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    of = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("bigint")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return with_secrets(docs).select(
        "doc_id",
        *[of(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(F.filter("secrets", lambda s: s.kind.isin(BASE_KINDS))), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
        of("entropy").alias("n_entropy"),
    )
