"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, and its result is
written as Parquet before the next one reads it.  A lost executor or a stopped run
so costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm import decontamination, near_duplicates, packing, quality_grades, secrets
from wordtally.session import new_run_folder


def drop_poor_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier finds readable."""
    model = quality_grades.fit_grades(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality_grades.with_grades(docs, model, into="_grades").where("_grades.kept").drop("_grades")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that quote little or nothing of the benchmark."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep every document, with its secrets masked and its length brought up to date."""
    length = F.coalesce(F.length("text").cast("bigint"), F.col("n_chars"))
    return secrets.redact(docs).withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), length))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and lay them out in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", drop_poor_text),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the documents table through all stages; returns the packed pieces."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        kept = stage(spark, docs, tables_dir)
        kept.write.parquet(f"{folder}/{i}")
        docs = spark.read.schema(kept.schema).parquet(f"{folder}/{i}")
    return docs
