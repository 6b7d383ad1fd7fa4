"""Words, lines and hashes of whole text columns, computed on their UTF-8 bytes with numpy.

Spark hands each task Arrow record batches.  The helpers here cut them into
slices of a few megabytes, so that memory stays bounded however many rows a
batch holds, and find the words of all texts in a slice at once.  A single long
text is never cut: it forms a slice of its own.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1_000
#: Spark and Python both hold a whole record batch in memory, and by default one has ten times as many rows.
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"

_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of base, modulo 2**64."""
    if len(_powers[base]) < n:
        grown = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        grown[0] = 1
        np.multiply.accumulate(grown, out=grown)
        if n > 4 * SLICE_BYTES:  # for one long text: not worth keeping
            return grown
        _powers[base] = grown
    return _powers[base][:n]


def lower_ascii() -> np.ndarray:
    """Byte translation that lower-cases A-Z and leaves other bytes alone."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def spaced_words() -> np.ndarray:
    """Bytes of words that only ASCII white space separates."""
    table = np.ones(256, bool)
    table[[0x20, *range(0x09, 0x0E)]] = False
    return table


def letter_words() -> np.ndarray:
    """Bytes of words made of ASCII letters and digits and of any other non-ASCII character."""
    table = np.zeros(256, bool)
    table[0x30:0x3A] = table[0x41:0x5B] = table[0x61:0x7B] = table[0x80:] = True
    return table


def hand_over_few_rows(docs: DataFrame) -> None:
    """Let the session hand texts to Python in record batches of SLICE_ROWS rows."""
    docs.sparkSession.conf.set(BATCH_ROWS, str(SLICE_ROWS))


def text_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches by rows so that each slice holds at most `size` bytes of text, or one long text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        before = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(before, before[row] + size, "right")) - 1
            end = min(max(end, row + 1), row + SLICE_ROWS, batch.num_rows)
            yield batch.slice(row, end - row)
            row = end


_kept: dict[object, object] = {}


def kept_by_worker(key: object, make: Callable[[], object]):
    """What make() gave for this key, kept by the worker process until one of its tasks needs something else."""
    if key not in _kept:
        release_memory()
        _kept[key] = make()
    return _kept[key]


def release_memory() -> None:
    """Drop what earlier tasks of this worker kept, and hand unused memory back to the system."""
    _kept.clear()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only the GNU C library has it
        trim(0)


def with_text_column(
    docs: DataFrame, text: str, into: str, kind: str, compute: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Add column `into` (Spark type `kind`), which `compute` makes from slices of the text column.

    All rows and other columns pass through unchanged; an older column called `into` is replaced.
    """
    hand_over_few_rows(docs)
    docs = docs.drop(into)
    names = [*docs.columns, into]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in text_slices(batches, text):
            yield pa.RecordBatch.from_arrays([*batch.columns, compute(batch.column(text))], names)
        release_memory()  # the worker may idle for long, next to joins that need the memory

    return docs.mapInArrow(run, StructType([*docs.schema.fields, *docs.select(F.lit(None).cast(kind).alias(into)).schema]))


@dataclass
class Texts:
    """The bytes of several texts end to end: text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Texts of an Arrow string column; a null counts as an empty text."""
        column = pc.fill_null(column.cast(pa.large_string()), "")
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text have their flag set."""
        return np.diff(np.searchsorted(np.flatnonzero(flags), self.offsets))

    def byte(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


@dataclass
class Spans:
    """Byte ranges of the texts (words or lines), in text order: those of text i are first[i]:first[i + 1]."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    fold: np.ndarray | None = None

    @cached_property
    def first(self) -> np.ndarray:
        return np.searchsorted(self.starts, self.texts.offsets)

    @cached_property
    def text_of(self) -> np.ndarray:
        """Index of the text that each range lies in."""
        return np.repeat(np.arange(len(self.texts)), np.diff(self.first))

    @cached_property
    def codes(self) -> np.ndarray:
        """A 64-bit hash of each range's bytes, after folding case if asked.

        Every block of eight bytes is scrambled, then again with its place in the range, and the results are added up.
        The last block holds the bytes that are left (up to seven) and their number.
        """
        data = self.texts.data if self.fold is None else self.fold[self.texts.data]
        data = np.append(data, np.zeros(8, np.uint8))
        eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        whole, left = np.divmod(self.ends - self.starts, 8)
        after = np.cumsum(whole + 1)
        first, last, left = after - whole - 1, after - 1, left.astype(np.uint64)
        place = np.arange(len(self.starts) + whole.sum()) - np.repeat(first, whole + 1)
        blocks = eight[np.repeat(self.starts, whole + 1) + 8 * place]
        blocks[last] = blocks[last] & ((np.uint64(1) << left * np.uint64(8)) - np.uint64(1)) | left << np.uint64(56)
        return np.add.reduceat(mix(mix(blocks + np.uint64(1)) + place.astype(np.uint64)), first)


def words(texts: Texts, is_word: np.ndarray, fold: np.ndarray | None = None) -> Spans:
    """Maximal runs of word bytes within each text."""
    inside = np.zeros(len(texts.data) + 2, np.int8)
    inside[1:-1] = is_word[texts.data]
    starts = inside[1:] > inside[:-1]
    ends = inside[1:] < inside[:-1]
    edges = texts.offsets[1:-1]
    touching = edges[(inside[edges] > 0) & (inside[edges + 1] > 0)]  # a word ends one text and another starts the next
    starts[touching] = ends[touching] = True
    return Spans(texts, np.flatnonzero(starts), np.flatnonzero(ends), fold)


def windows(spans: Spans, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where `size` consecutive ranges of one text start, and a 64-bit hash of each such window."""
    n = len(spans.starts) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.flatnonzero(spans.text_of[:n] == spans.text_of[size - 1 :])
    code = np.zeros(len(at), np.uint64)
    for k in range(size):
        code = code * np.uint64(_BASE) + spans.codes[at + k]
    return at, mix(code)
