"""Recover a running word count whose saved totals are lost, from the log and the commit ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.functions.text import decode_utf8
from wordtally.operators.batching import PARTITION_KEY
from wordtally.operators.counts import count_words, spread
from wordtally.operators.joins import settled
from wordtally.plans.groups import GroupRead
from wordtally.sinks.saved_state import SavedState


def restore_totals(state: SavedState, read: GroupRead, run_seq: int) -> None:
    """Count again what the group had read by its ledger, and save totals and positions in one write.

    ``state`` is a new one (see ``plans.live.running_state``).  The restore takes a run number of its own; the job that goes
    on from it (``LiveRunningWordCount``) takes a later one.  A restore that stopped halfway can simply run again.
    After a rewind, records above the latest position are left for that job to read again.
    """
    starts = settled(read.starts.select(*PARTITION_KEY, "start_offset"))
    before = read.subscribed.join(starts, PARTITION_KEY).where("offset < start_offset")
    totals = count_words(spread(before.select(decode_utf8("value").alias("value"))))
    positions = starts.withColumnRenamed("start_offset", "next_offset")
    state.save(run_seq, 0, totals.unionByName(positions, allowMissingColumns=True))


def recovered_totals(state: SavedState, run_seq: int) -> DataFrame:
    """Per word, the total that the restore with this run number saved, and the one at hand: word, cnt_restored, cnt."""
    words = lambda rows, name: rows.where("word is not null").select("word", F.col("cnt").alias(name))
    restored = words(state.read((run_seq, 1)), "cnt_restored")
    return words(state.read(), "cnt").join(restored, "word", "left").fillna(0, ["cnt_restored"]).select("word", "cnt_restored", "cnt")
