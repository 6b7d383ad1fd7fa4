"""Pack tokenized documents into training sequences by harmonic classes.

Documents longer than a sequence give whole sequences first.  What is left of a
document, of length n, belongs to class k = capacity // n, and k parts of one
class always fit one sequence.  Every partition fills its own sequences, so no
rows are exchanged.  The gap that a class leaves in a sequence is filled by
cutting from one spare document, which leaves padding only in the last sequence
of each partition.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from wordtally.llm.piece_encoder import ENCODED_BYTES, encoder_for, read_vocabulary
from wordtally.llm.text_batches import hand_over_few_rows, text_slices

SEQUENCE_TOKENS = 4096
VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
ID_BYTES = 4
#: Sequences per record batch that a task hands back.
SEQUENCES_AT_ONCE = 128


@dataclass
class Piece:
    """Part of a document: its ids as bytes, and where they start in the document."""

    doc: object
    start: int
    ids: memoryview
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, n: int) -> tuple[Piece, Piece | None]:
        """The first n ids, and the rest if there is any."""
        if n >= len(self):
            return self, None
        head, rest = self.ids[: n * ID_BYTES], self.ids[n * ID_BYTES :]
        return Piece(self.doc, self.start, head, self.doc_tokens), Piece(self.doc, self.start + n, rest, self.doc_tokens)


@dataclass
class HarmonicPacker:
    """Fills sequences of `capacity` ids with the pieces given to add(); `full` collects the finished ones."""

    capacity: int
    full: list[list[Piece]] = field(default_factory=list)
    classes: dict[int, list[Piece]] = field(default_factory=lambda: defaultdict(list))
    spare: Piece | None = None
    short: list[Piece] | None = None
    gap: int = 0

    def add(self, rest: Piece | None) -> None:
        while rest and len(rest) >= self.capacity:
            piece, rest = rest.cut(self.capacity)
            self.full.append([piece])
        if not rest:
            return
        if not self.spare:
            self.spare = rest
        else:
            k = self.capacity // len(rest)
            self.classes[k].append(rest)
            if len(self.classes[k]) == k:
                self.short = self.classes.pop(k)
                self.gap = self.capacity - sum(map(len, self.short))
        self._fill()

    def _fill(self) -> None:
        """Top up the sequence that is short of ids from the spare document."""
        while self.short is not None and self.gap and self.spare:
            piece, self.spare = self.spare.cut(self.gap)
            self.short.append(piece)
            self.gap -= len(piece)
        if self.short is not None and not self.gap:
            self.full.append(self.short)
            self.short = None

    def finish(self) -> None:
        """Lay what is left end to end."""
        left = [self.spare, *(p for pieces in self.classes.values() for p in pieces)]
        self.spare, self.classes = None, defaultdict(list)
        for piece in left:
            self.spare = piece
            while self.spare:
                if self.short is None:
                    self.short, self.gap = [], self.capacity
                self._fill()
        if self.short:
            self.full.append(self.short)
            self.short = None


def pack(
    docs: DataFrame, text: str = "text", key: str = "doc_id", capacity: int = SEQUENCE_TOKENS,
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenize whole documents and pack them; returns a row for each piece of a document.

    Columns: `key`, start (ids of the document before the piece), ids (little-endian unsigned 32-bit),
    doc_tokens (ids of the whole document), sequence_id, and offset (ids before the piece in its sequence).
    Every document ends with END_OF_DOCUMENT, so an empty or null text still gives one id.  Repeated rows
    are packed as often as they occur.  A sequence shorter than `capacity` is to be padded by its reader.
    """
    hand_over_few_rows(docs)
    content = vocabulary or read_vocabulary(VOCABULARY)
    end = END_OF_DOCUMENT.to_bytes(ID_BYTES, "little")
    rows = docs.select(key, text)
    numbers = [StructField(c, LongType()) for c in ("start", "doc_tokens", "sequence_id", "offset")]
    schema = StructType([rows.schema[key], numbers[0], StructField("ids", BinaryType()), *numbers[1:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = encoder_for(content), HarmonicPacker(capacity)
        sequence = TaskContext.get().partitionId() << 40

        def finished() -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for pieces in packer.full:
                offset = 0
                for p in pieces:
                    out.append((p.doc, p.start, p.ids, p.doc_tokens, sequence, offset))
                    offset += len(p)
                sequence += 1
            packer.full = []
            kinds = [kind, pa.int64(), pa.binary(), *[pa.int64()] * 3]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], schema.names)

        kind = None
        for batch in text_slices(batches, text, ENCODED_BYTES):
            kind = batch.column(key).type
            for doc, ids in zip(batch.column(key).to_pylist(), encoder.encode(batch.column(text))):
                packer.add(Piece(doc, 0, memoryview(ids + end), len(ids) // ID_BYTES + 1))
                if len(packer.full) >= SEQUENCES_AT_ONCE:
                    yield finished()
        packer.finish()
        if packer.full:
            yield finished()

    return rows.mapInArrow(run, schema)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every part of every document lies in the packed sequences, with a checksum of its ids."""
    return describe(pack(spark.read.parquet(f"{tables_dir}/documents.parquet")))


def describe(pieces: DataFrame) -> DataFrame:
    """Replace the ids of packed pieces by their number and checksum."""
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / ID_BYTES).cast("bigint").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
    )
