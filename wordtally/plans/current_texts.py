"""Word totals over texts as they stand now, while texts are replaced and deleted.

Only the difference counts: when a text changes, the words of the old one are taken back and those of the new one
added.  Current texts and totals are saved together, so a stop at any moment leaves them in step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtally.functions.text import decode_utf8, is_hidden_name, split_lines
from wordtally.operators.counts import explode_words, spread
from wordtally.operators.joins import settled
from wordtally.plans import tables
from wordtally.session import new_run_folder
from wordtally.sinks.batches import read_batches, write_batch
from wordtally.sinks.saved_state import SavedState
from wordtally.sources.files import file_bodies
from wordtally.streaming.micro_batch import start_foreach_batch

STATE = "id string, word string, version bigint, value string, cnt bigint"
CHANGES = "word string, cnt bigint, batch_id bigint"


class CurrentTexts:
    """Texts by id, and the totals of their words.

    ``words_of`` turns rows with a text in ``value`` into one row per word.
    """

    def __init__(self, spark: SparkSession, path: str, words_of: Callable[[DataFrame], DataFrame]):
        latest = lambda rows: rows.groupBy("id", "word").agg(F.max(F.struct("version", "value", "cnt")).alias("r")).select("id", "word", "r.*")
        self.state, self.words_of = SavedState(spark, path, STATE, latest), words_of

    def apply(self, batch_id: int, texts: DataFrame) -> DataFrame:
        """Replace texts (id, version, value; one row per id) and return the totals that changed: word, cnt.

        A null value deletes the text.  A version no later than the one at hand changes nothing.  A batch applied
        again gives what it gave before.
        """
        before = self.state.read((0, batch_id))
        known = before.where("id is not null").select("id", F.col("version").alias("old_version"), F.col("value").alias("old_value"))
        changed = texts.select("id", "version", "value").join(known, "id", "left").where("old_version is null or version > old_version")
        changed = settled(changed)
        signed = lambda value, sign: self.words_of(changed.select(F.col(value).alias("value"))).select("word", F.lit(sign).alias("n"))
        moved = signed("value", 1).union(signed("old_value", -1)).groupBy("word").agg(F.sum("n").alias("n")).where("n <> 0")
        totals = before.where("word is not null").select("word", F.col("cnt").alias("old"))
        totals = settled(moved.join(totals, "word", "left").select("word", (F.coalesce("old", F.lit(0)) + F.col("n")).alias("cnt")))
        rows = changed.select("id", "version", "value").unionByName(
            totals.withColumn("version", F.lit(batch_id).cast("bigint")), allowMissingColumns=True
        )
        self.state.save(0, batch_id, rows)
        return totals

    def totals(self) -> DataFrame:
        """All words of the current texts: word, cnt."""
        return self.state.read().where("word is not null and cnt > 0").select("word", "cnt")


class EditedPostsWordCount:
    """Streaming word totals over posts, from a log in which each record replaces its post's text.

    A post is a topic, partition and key, and a null payload deletes it.  Every batch writes the words whose total
    differs from the batch before, 0 for words that are gone.  Edits within a batch never show, and a batch without records
    changes nothing.  Restarted on its checkpoint and folder, the job goes on where it stopped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.texts = CurrentTexts(spark, self.folder + "/state", explode_words)

    def process(self, df: DataFrame, batch_id: int) -> None:
        post = F.concat_ws(" ", "partition", F.hex("key"), "topic")
        last = df.groupBy(post.alias("id")).agg(F.max(F.struct("offset", "value")).alias("r"))
        texts = last.select("id", F.col("r.offset").alias("version"), decode_utf8("r.value").alias("value"))
        write_batch(self.texts.apply(batch_id, texts), self.folder + "/changes", batch_id)

    def start(self, records: DataFrame, checkpoint: str, interval: str | None = None) -> StreamingQuery:
        return start_foreach_batch(records, self.process, checkpoint, interval)

    def changes(self) -> DataFrame:
        return read_batches(self.spark, self.folder + "/changes", CHANGES).select("batch_id", "word", "cnt")


class FolderWordCount:
    """Word totals of an input folder, kept right while files land and replace others at the same path.

    Names that start with '_' or '.' are skipped, and '.gz' files are gunzipped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        lines = lambda rows: rows.select(F.explode(split_lines("value")).alias("value"))
        self.texts = CurrentTexts(spark, folder, lambda rows: explode_words(lines(rows)))

    def land(self, landing: int, files: DataFrame) -> DataFrame:
        """Take in stored files (file_id, path, modified_at, content) and return the totals that changed.

        Landings are numbered in order.  Within one, of files at the same path the last by modified_at and file_id counts.
        """
        names = files.where(~is_hidden_name("path")).groupBy("path").agg(F.max(F.struct("modified_at", "file_id")).alias("last"))
        last = files.join(names.select("path", "last.file_id"), ["path", "file_id"], "left_semi")
        bodies = file_bodies(spread(last)).select(F.col("path").alias("id"), F.lit(landing).cast("bigint").alias("version"), F.col("body").alias("value"))
        return self.texts.apply(landing, bodies)


def replaced_files_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of the input folder after the files of text_files, then those of file_updates have landed."""
    folder = FolderWordCount(spark, new_run_folder(spark, "folder-totals"))
    for landing, name in enumerate(("text_files", "file_updates")):
        folder.land(landing, tables.table(spark, tables_dir, name))
    return folder.texts.totals()
