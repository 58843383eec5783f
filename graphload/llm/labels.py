"""Labelled rows for fitting a model, and the fold that is held out from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GRAIN = 1_000_000


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number of a document: crc32 of its id as text, modulo folds. A null id is in fold 0."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, train: Column, max_rows: int) -> DataFrame:
    """(doc_id, text, label) of about ``max_rows`` labelled training documents, or of all if fewer.

    Rows are chosen by a hash of the id, so every run picks the same. Only
    ``target`` is read from the labels; null labels, ids and texts are left out.
    """
    known = labels.where(F.col(target).isNotNull() & F.col("doc_id").isNotNull() & train).select("doc_id", F.col(target).cast("int").alias("label"))
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(_GRAIN)) < int(share * _GRAIN))
    return docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(chosen, "doc_id")
