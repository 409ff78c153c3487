"""Held-out folds and bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that no model learns from, and for null."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(True))


def bounded_sample(labelled: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label at most, chosen by a hash of ``doc_id``; adds ``weight``.

    Labels are counted first over a narrow scan. ``weight`` is the number of rows that each
    sampled one stands for.
    """
    share = F.least(F.lit(1.0), F.lit(float(per_label)) / F.count("*"))
    shares = F.broadcast(labelled.groupBy(label).agg(share.alias("_share")))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    return (labelled.join(shares, label).where(draw < F.col("_share"))
            .withColumn("weight", 1 / F.col("_share")).drop("_share"))
