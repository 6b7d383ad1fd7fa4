"""Token ids in Arrow files of equal-length sequences.

Each file is an Arrow IPC file.  Its record batches hold two fixed-size lists per
row: `ids`, a sequence of token ids, and `mask`, which is false on the padding of
the last sequence.  Readers map the file into memory and reach any sequence
without copying or decoding.  Documents follow each other in order of their ids,
and an index in Parquet says where each one lies.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wordtally.llm.piece_encoder import ENCODED_BYTES, encoder_for, read_vocabulary
from wordtally.llm.text_batches import text_slices
from wordtally.session import new_run_folder

VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
SEQUENCE_TOKENS = 2048
SEQUENCES_PER_BATCH = 256


class SequenceWriter:
    """Writes a stream of ids as fixed-size sequences; only the last one is padded."""

    def __init__(self, uri: str, width: type, length: int = SEQUENCE_TOKENS):
        self.length, self.width = length, width
        self.held, self.n_held, self.written = [], 0, 0
        self.schema = pa.schema([
            ("ids", pa.list_(pa.from_numpy_dtype(width), length)), ("mask", pa.list_(pa.bool_(), length)),
        ])
        system, path = pafs.FileSystem.from_uri(uri)
        self.sink = system.open_output_stream(path)
        self.file = pa.ipc.new_file(self.sink, self.schema)

    def add(self, ids: np.ndarray) -> int:
        """Append a document's ids; returns how many ids came before."""
        before = self.written + self.n_held
        self.held.append(ids.astype(self.width))
        self.n_held += len(ids)
        if self.n_held >= self.length * SEQUENCES_PER_BATCH:
            self._write(self.length * SEQUENCES_PER_BATCH)
        return before

    def _write(self, step: int) -> None:
        ids = np.concatenate(self.held)
        whole = len(ids) // step * step
        for at in range(0, whole, step):
            self._batch(ids[at : at + step], step)
        self.held, self.n_held = [ids[whole:]], len(ids) - whole

    def _batch(self, ids: np.ndarray, used: int) -> None:
        mask = np.arange(len(ids)) < used
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)]
        self.file.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))
        self.written += used

    def close(self) -> None:
        if self.n_held:
            ids = np.concatenate(self.held)
            self._batch(np.pad(ids, (0, -len(ids) % self.length)), len(ids))
        self.file.close()
        self.sink.close()


class SequenceReader:
    """Random access to the ids of one file; nothing is copied unless a range crosses record batches."""

    def __init__(self, uri: str):
        system, path = pafs.FileSystem.from_uri(uri)
        local = isinstance(system, pafs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(path) if local else system.open_input_file(path))
        self.batch_tokens = self.file.schema.field("ids").type.list_size * SEQUENCES_PER_BATCH
        self.at, self.ids = -1, None

    def _batch(self, i: int) -> np.ndarray:
        if i != self.at:
            self.at, self.ids = i, self.file.get_batch(i).column("ids").flatten().to_numpy()
        return self.ids

    def read(self, start: int, n: int) -> np.ndarray:
        parts, end = [], start + n
        while start < end:
            i, skip = divmod(start, self.batch_tokens)
            parts.append(self._batch(i)[skip : skip + end - start])
            start += len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def write_token_files(
    docs: DataFrame, folder: str, text: str = "text", key: str = "doc_id", vocabulary: str | None = None
) -> DataFrame:
    """Tokenize whole documents into Arrow files under `folder`, in order of `key`; returns the index.

    The index (also Parquet, under folder/index) has a row for each document: `key`, part (files in order),
    file, first (ids before it in the file) and n_tokens.  A null or empty text has just END_OF_DOCUMENT.  Null
    keys come first, and rows with equal keys are ordered by text.  A task that runs again writes a file of
    another name, and the index names only the files of tasks that succeeded.  `folder` must be a path that
    all executors share and that pyarrow can write (a mounted folder, or a file, hdfs, s3 or gs URI).
    """
    content = vocabulary or read_vocabulary(VOCABULARY)
    rows = docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key, text)
    schema = StructType([
        rows.schema[key], StructField("part", LongType()), StructField("file", StringType()),
        StructField("first", LongType()), StructField("n_tokens", LongType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encoder = TaskContext.get(), encoder_for(content)
        width = np.uint16 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        part, writer = task.partitionId(), None
        file = f"part-{part:06d}-{task.taskAttemptId()}.arrow"
        for batch in text_slices(batches, text, ENCODED_BYTES):
            writer = writer or SequenceWriter(f"{folder}/{file}", width)
            sizes, first = [], []
            for ids in encoder.encode(batch.column(text)):
                ids = np.append(np.frombuffer(ids, "<u4"), END_OF_DOCUMENT)
                first.append(writer.add(ids))
                sizes.append(len(ids))
            n = len(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array([part] * n, pa.int64()), pa.array([file] * n), pa.array(first, pa.int64()), pa.array(sizes, pa.int64())],
                schema.names,
            )
        if writer:
            writer.close()

    # The folder must exist before executors write to it.
    system, path = pafs.FileSystem.from_uri(folder)
    system.create_dir(path)
    rows.mapInArrow(run, schema).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(schema).parquet(f"{folder}/index")


def with_checksums(index: DataFrame, folder: str) -> DataFrame:
    """Read every indexed document back from its file and add the checksum of its ids as 32-bit integers."""
    schema = StructType([*index.schema.fields, StructField("ids_crc32", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, reader = None, None
        for batch in batches:
            found = []
            for file, first, n in zip(*(batch.column(c).to_pylist() for c in ("file", "first", "n_tokens"))):
                if file != name:
                    name, reader = file, SequenceReader(f"{folder}/{file}")
                found.append(zlib.crc32(reader.read(first, n).astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())], schema.names)

    return index.mapInArrow(run, schema)


def token_file_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and list every document's place and checksum."""
    folder = new_run_folder(spark, "token-files")
    index = write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), folder)
    # One row per file: their number is that of the tasks, so one window and a broadcast hold them.
    sizes = index.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    return with_checksums(index, folder).join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32"
    )
