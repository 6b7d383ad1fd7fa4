"""A bounded sample of labelled documents to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, target: Column, limit: int, key: str = "doc_id") -> DataFrame:
    """At most `limit` documents with their label in column `target`.

    The choice depends only on the ids, so it is the same on every run.  Labels that are null, or that
    belong to no document, are left out; of repeated labels the highest counts.
    """
    chosen = (
        labels.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(target).alias("target"))
        .where("target is not null").orderBy(F.xxhash64(key), key).limit(limit)
    )
    return docs.join(F.broadcast(chosen), key)
