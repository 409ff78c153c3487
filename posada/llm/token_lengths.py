"""Exact histogram of encoded document lengths, with the answer for every context limit."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from posada.llm.encoding import encoder

#: Lengths whose running sums one window group holds.
LENGTHS_PER_BLOCK = 256


def length_histogram(docs: DataFrame, rank_file: str) -> DataFrame:
    """``length, documents``: how many documents have each encoded length.

    Only the ``text`` column is read. A null or empty text has length 0 and counts. Every
    task counts its own documents first, so the shuffle carries counts, not documents.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.fromiter(map(len, encoder(rank_file).encode(batch.column(0))), np.int64)
            found, documents = np.unique(lengths, return_counts=True)
            yield pa.record_batch({"length": found, "documents": documents.astype(np.int64)})

    counts = docs.select(F.col("text").cast("string")).mapInArrow(count, "length long, documents long")
    return counts.groupBy("length").agg(F.sum("documents").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """One row per length that occurs, read as a context limit of that many tokens.

    ``documents`` and ``tokens`` have exactly this length; ``documents_over`` are longer.
    ``tokens_kept`` remain when every document is cut at the limit, ``tokens_cut`` are lost.
    ``share_within`` is the share of documents no longer than the limit, so the q-quantile is
    the first length whose share reaches q. No rows for an empty histogram.

    Sums run from the longest length down, inside blocks of neighbouring lengths and then over
    the totals of the blocks, so no task sorts the whole histogram.
    """
    rows = histogram.withColumns({"tokens": F.col("length") * F.col("documents"),
                                  "_block": F.floor(F.col("length") / LENGTHS_PER_BLOCK)})
    longest_first, everything = Window.orderBy(F.desc("_block")), Window.partitionBy()
    blocks = (rows.groupBy("_block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
              .select("_block",
                      (F.sum("d").over(longest_first) - F.col("d")).alias("_documents_above"),
                      (F.sum("t").over(longest_first) - F.col("t")).alias("_tokens_above"),
                      F.sum("d").over(everything).alias("_documents"), F.sum("t").over(everything).alias("_tokens")))
    inside = Window.partitionBy("_block").orderBy(F.desc("length"))

    def longer(column: str) -> Column:
        return F.sum(column).over(inside) - F.col(column) + F.col(f"_{column}_above")

    cut = F.col("_tokens_over") - F.col("length") * F.col("documents_over")
    return (rows.join(blocks, "_block")
            .withColumns({"documents_over": longer("documents"), "_tokens_over": longer("tokens")})
            .select("length", "documents", "tokens", "documents_over", (F.col("_tokens") - cut).alias("tokens_kept"),
                    cut.alias("tokens_cut"), (1 - F.col("documents_over") / F.col("_documents")).alias("share_within")))


def cut_at(histogram: DataFrame, limits: Iterable[int]) -> DataFrame:
    """``context_limit, documents_over, tokens_kept, tokens_cut`` for limits of the caller's choice."""
    spark = histogram.sparkSession
    asked = spark.createDataFrame([(int(n),) for n in limits], "context_limit long")
    longer = F.greatest(F.col("length") - F.col("context_limit"), F.lit(0))
    return (histogram.join(F.broadcast(asked)).groupBy("context_limit")
            .agg(F.sum(F.when(longer > 0, F.col("documents")).otherwise(0)).alias("documents_over"),
                 F.sum((F.col("length") - longer) * F.col("documents")).alias("tokens_kept"),
                 F.sum(longer * F.col("documents")).alias("tokens_cut")))
