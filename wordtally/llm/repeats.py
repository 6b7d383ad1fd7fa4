"""Find long passages that repeat earlier text anywhere in a corpus.

A full suffix index of a large corpus would have to pass through one task.  This one
is sampled and cut into independent parts.  In every window of `length` bytes the
run of ANCHOR_BYTES with the lowest hash is an anchor, so equal windows have
equal anchors at the same place.  Occurrences of an anchor, sorted with the text
around them, form one stretch of the suffix order.  Anchors that occur once are dropped, and
what is left is scanned in order: each window that the stretch has seen before, in
an earlier text or further up in the same one, is a repeat.  Copies of whole texts are
left out of the scan, as their first text stands for them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.text_batches import _BASE, _BYTE_CODES, _INVERSE, Texts, mix, powers, text_slices

REPEAT_BYTES = 100
ANCHOR_BYTES = 32

SPANS = "array<struct<start:bigint,stop:bigint>>"


def run_codes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the `size` bytes from each position on."""
    n = len(data) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[size:] - sums[:n]) * powers(_INVERSE, n))


def anchors(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all windows of `length` bytes that lie within one text: their hash, the first window, and how many follow each other."""
    codes = run_codes(texts.data, ANCHOR_BYTES)
    width = length - ANCHOR_BYTES + 1
    if len(codes) < width:
        return codes[:0], np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = codes >> np.uint64(32) << np.uint64(32) | np.arange(len(codes), dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[: len(least) - width + span], least[width - span :])
    within = np.zeros(len(texts.data) + 1, np.int32)  # windows that may start here
    starts, ends = texts.offsets[:-1], texts.offsets[1:] - length + 1
    np.add.at(within, starts[ends > starts], 1)
    np.add.at(within, ends[ends > starts], -1)
    window = np.flatnonzero(np.cumsum(within)[: len(least)] > 0)
    at = (least[window] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.diff(at, prepend=-1))
    return codes[at[new]], window[new], np.diff(new, append=len(at))


def _anchor_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts = Texts.of(batch.column("text"))
            codes, start, n = anchors(texts, length)
            row = np.searchsorted(texts.offsets, start, "right") - 1
            place = (start - texts.offsets[row]) * length + n  # both in one number, as there are very many
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes.view(np.int64)), batch.column("id").take(pa.array(row)), pa.array(place)],
                ["code", "id", "place"],
            )

    return run


def _context_rows(length: int):
    """The bytes of all windows that each anchor stands for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts, found = Texts.of(batch.column("text")), batch.column("found")
            sizes = np.diff(found.offsets.to_numpy())
            row, flat = np.repeat(np.arange(len(sizes)), sizes), found.flatten()
            base = texts.offsets[row]
            start, n = np.divmod(flat.field("place").to_numpy(), length)
            start, n = start + base, n + length - 1
            for i in range(0, len(start), 20_000):
                some = slice(i, i + 20_000)
                ends = np.cumsum(n[some])
                picked = np.arange(ends[-1]) + np.repeat(start[some] - ends + n[some], n[some])
                context = pa.Array.from_buffers(
                    pa.binary(), len(ends), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(texts.data[picked])]
                )
                yield pa.RecordBatch.from_arrays(
                    [flat.field("code")[i : i + 20_000], batch.column("id").take(pa.array(row[some])), pa.array(start[some] - base[some]), context],
                    ["code", "id", "start", "context"],
                )

    return run


def _repeat_rows(length: int):
    """Reads contexts in order of code, id and start; gives the stretches of windows that occurred before."""

    def judge(rows: pa.Table, seen: np.ndarray) -> tuple[pa.RecordBatch, np.ndarray]:
        """`seen`: sorted hashes of windows of the first code, from batches before."""
        rows = rows.combine_chunks()
        context, code = rows["context"].chunk(0), rows["code"].to_numpy()
        offsets = np.frombuffer(context.buffers()[1], np.int32)[context.offset : context.offset + len(context) + 1].astype(np.int64)
        data = np.frombuffer(context.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        n = np.maximum(np.diff(offsets) - length + 1, 0)
        row = np.repeat(np.arange(len(n)), n)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        windows = run_codes(data, length)[offsets[row] + nth]
        ids, start = rows["id"].to_numpy()[row], rows["start"].to_numpy()[row] + nth
        order = np.lexsort((start, ids, windows))
        windows, ids, start, row = windows[order], ids[order], start[order], row[order]
        new = np.append(True, windows[1:] != windows[:-1])
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        repeats = (ids != ids[first]) | (start != start[first])
        repeats |= (code[row] == code[0]) & np.isin(windows, seen)
        last = np.unique(windows[code[row] == code[-1]])
        seen = np.union1d(seen, last) if code[0] == code[-1] else last
        ids, start = ids[repeats], start[repeats]
        order = np.lexsort((start, ids))
        ids, start = ids[order], start[order]
        new = np.append(True, (ids[1:] != ids[:-1]) | (start[1:] > start[:-1] + 1))[: len(ids)]
        stop = start[np.append(new[1:], True)[: len(ids)]] + length
        return pa.RecordBatch.from_arrays([pa.array(ids[new]), pa.array(start[new]), pa.array(stop)], ["id", "start", "stop"]), seen

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, seen, seen_code = None, np.zeros(0, np.uint64), None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]) if held is not None else rows
            if not len(rows):
                continue
            code, ids = rows["code"].to_numpy(), rows["id"].to_numpy()
            # The contexts of one text and anchor stay together; the last ones may go on in the next batch.
            cut = int(np.flatnonzero((code != code[-1]) | (ids != ids[-1]))[-1]) + 1 if ((code != code[-1]) | (ids != ids[-1])).any() else 0
            held = rows.slice(cut)
            if cut:
                seen = seen if code[0] == seen_code else seen[:0]
                seen_code = code[cut - 1]
                out, seen = judge(rows.slice(0, cut), seen)
                yield out
        if held is not None and len(held):
            yield judge(held, seen if held["code"][0].as_py() == seen_code else seen[:0])[0]

    return run


def with_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = REPEAT_BYTES) -> DataFrame:
    """Columns `key`, `text` and repeats: the byte ranges (start, stop) of each text that repeat earlier text.

    A byte is in a range if a string of `length` bytes that covers it also starts earlier: in a text with a smaller
    key, or further up in the same one.  Texts are UTF-8 bytes, and strings never cross texts.  Keys are whole
    numbers that name one text each; a repeated row gives the same ranges again.  A row without a key is compared
    with nothing and has no ranges, and neither has a null text.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    keyed = rows.where("id is not null")
    first = keyed.groupBy(F.md5("text").alias("md5")).agg(F.min("id").alias("id")).select("id")

    found = keyed.mapInArrow(_anchor_rows(length), "code bigint, id bigint, place bigint")
    shared = found.groupBy("code").agg(F.count("*").alias("n")).where("n > 1").select("code")
    places = found.join(shared, "code").groupBy("id").agg(F.collect_list(F.struct("code", "place")).alias("found"))
    places = places.join(first, "id", "left_semi")
    contexts = keyed.join(places, "id").select("id", "text", "found")
    contexts = contexts.mapInArrow(_context_rows(length), "code bigint, id bigint, start bigint, context binary")
    ranges = contexts.repartition("code").sortWithinPartitions("code", "id", "start")
    ranges = ranges.mapInArrow(_repeat_rows(length), "id bigint, start bigint, stop bigint")
    ranges = ranges.groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("repeats"))

    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("start"), F.octet_length("text").cast("bigint").alias("stop")))
    none = F.array().cast(SPANS)
    is_copy = F.col("is_first").isNull() & (F.octet_length("text") >= length)
    marked = keyed.join(first.withColumn("is_first", F.lit(True)), "id", "left").join(ranges, "id", "left")
    marked = marked.select("id", "text", F.when(is_copy, whole).otherwise(F.coalesce("repeats", none)).alias("repeats"))
    return marked.union(rows.where("id is null").withColumn("repeats", none)).toDF(key, text, "repeats")


def removal_summary(repeats: DataFrame) -> DataFrame:
    """For the result of with_repeats: what removing the ranges takes from each text, and a digest of the rest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts, ranges = Texts.of(batch.column("text")), batch.column("repeats")
            row = np.repeat(np.arange(len(texts)), np.diff(ranges.offsets.to_numpy()))
            flat = ranges.flatten()
            change = np.zeros(len(texts.data) + 1, np.int64)
            np.add.at(change, flat.field("start").to_numpy() + texts.offsets[row], 1)
            np.add.at(change, flat.field("stop").to_numpy() + texts.offsets[row], -1)
            gone = np.cumsum(change)[:-1] > 0
            starts = gone & np.append(True, ~gone[:-1])[: len(gone)]
            edges = texts.offsets[:-1][np.diff(texts.offsets) > 0]
            starts[edges] = gone[edges]
            kept = [hashlib.sha256(texts.data[a:b][~gone[a:b]]).hexdigest() for a, b in zip(texts.offsets[:-1], texts.offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (np.diff(texts.offsets), texts.count(gone), texts.count(starts), kept))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    return repeats.mapInArrow(run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, those that repeat earlier text, in how many runs, and a digest of the others."""
    return removal_summary(with_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet")))
