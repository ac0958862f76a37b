"""A bounded sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, learn_from: Column,
                    max_documents: int, max_characters: int) -> DataFrame:
    """(text, label) of at most ``max_documents`` labelled documents of at most ``max_characters`` each.

    ``learn_from`` is a condition on doc_id that a row must meet. The documents
    are drawn by a hash of their id, so the same tables give the same sample. Ids
    labelled both ways or not 0 or 1 are left out; repeated ids count once.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & learn_from)
        .groupBy("doc_id").agg(F.min(label).cast("int").alias("label"), F.max(label).cast("int").alias("highest"))
        .where(F.col("label") == F.col("highest"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
        .select(F.col("doc_id").alias("label_id"), "label")
    )
    return (
        documents.select("doc_id", "text").where(F.length("text").between(1, max_characters))
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("label_id"))
        .groupBy("label_id").agg(F.min("text").alias("text"), F.min("label").alias("label"))
        .orderBy("label_id").select("text", "label")
    )
