"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. New documents are reduced to one
row per digest, compared with the index by a sort-merge anti-join that leaves the index where
it is, and what is new is appended.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posada.sources.staging import staged

KEY = "text_sha256"


def text_digest(text: Column) -> Column:
    """Hex SHA-256 of the text with every run of ASCII white space read as one space; null is empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


class DigestIndex:
    """Digests already held, with the document that stands for each, in the folder ``path``.

    ``buckets`` is fixed when the index is first made: about the final size in bytes over
    200 MB. Later sessions open the same folder with the same number.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self.buckets = buckets
        self.table = f"text_digests_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} ({KEY} STRING, keep_id BIGINT, load STRING) USING parquet "
                  f"CLUSTERED BY ({KEY}) SORTED BY ({KEY}) INTO {buckets} BUCKETS LOCATION '{path}'")
        self.spark = spark

    def read(self) -> DataFrame:
        return self.spark.table(self.table).hint("merge")

    def append(self, digests: DataFrame) -> None:
        """Add rows of (text_sha256, keep_id, load), one file per bucket."""
        digests.repartition(self.buckets, KEY).write.insertInto(self.table)


def deduplicate(docs: DataFrame, index: DigestIndex, load: str | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` names the document that stays for this text: the one in the index, or else the
    smallest ``doc_id`` among these rows, which then enters the index. ``group_size`` counts the
    rows of ``docs`` with this text. Exactly one row of a new text is ``kept``, also where rows
    repeat an id; null ids come last. Null texts equal empty ones; other columns are ignored.

    ``load`` names these rows. A load that broke off is repeated under its name, with the same rows:
    texts that it had entered count as its own, so the same rows are kept as without the break.
    """
    load = load or uuid.uuid4().hex
    rows = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text")).alias(KEY),
                              F.monotonically_increasing_id().alias("_row")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))
    groups = staged(rows.groupBy(KEY).agg(first.alias("first"), F.count("*").alias("group_size")))
    new = groups.join(index.read(), KEY, "left_anti")
    index.append(new.select(KEY, F.col("first.doc_id").alias("keep_id"), F.lit(load).alias("load")))
    # Read back from files, so that a text with very many copies can be split among tasks below.
    owners = staged(groups.join(index.read(), KEY)
                    .select(KEY, "keep_id", "group_size",
                            F.when(F.col("load") == load, F.col("first._row")).alias("_kept_row")))
    return rows.join(owners, KEY).select("doc_id", "keep_id", "group_size",
                                         F.col("_row").eqNullSafe(F.col("_kept_row")).alias("kept"), KEY)
