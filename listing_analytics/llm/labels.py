"""Which labelled documents a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labels that are sent to every task at most; they take some 20 bytes each.
MOST_SENT = 10_000_000


def fold(id_column: str, folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(folds))


def training_rows(documents: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int) -> DataFrame:
    """(doc_id, text, label) of the labelled documents outside the held-out fold.

    Up to `MOST_SENT` labels go to the texts, so that these stay where they
    are; of more, both are shuffled.
    """
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("byte").alias("label"))
    if known.count() <= MOST_SENT:
        known = F.broadcast(known)
    return documents.where(fold("doc_id", folds) != held_out).select("doc_id", "text").join(known, "doc_id")


def bounded_sample(rows: DataFrame, size: int) -> DataFrame:
    """About `size` of the rows, chosen evenly by a hash of doc_id; all of them if there are no more."""
    share = min(1.0, size / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))
