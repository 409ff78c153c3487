"""Word counts per arriving text, never accumulated across texts.

Each micro-batch is counted on its own inside ``foreachBatch`` (a stateless
aggregation keyed by the text's id) and written to its own ``lote=<batch>``
folder, so every output row is labelled by its input, a total never carries
over from one text to the next, and a replayed batch replaces its folder.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from posada.plans.legacy import text_lines


def _neighbours_counted(lines: DataFrame, id_column: str) -> DataFrame:
    """(id, word, count) of ``(id, value)`` lines, counting neighbouring lines with the same id together.

    A text's lines stand together, so a task holds the words of one text at a time.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, words = None, Counter()

        def rows(texts: list[tuple[object, Counter]]) -> pa.RecordBatch:
            ids = pa.array([text_id for text_id, found in texts for _ in found], id_type)
            return pa.record_batch({id_column: ids, "word": pa.array([word for _, found in texts for word in found], pa.string()),
                                    "count": pa.array([n for _, found in texts for n in found.values()], pa.int64())})

        for batch in batches:
            id_type, ended = batch.schema.field(0).type, []
            for text_id, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if text_id != last and words:
                    ended.append((last, words))
                    words = Counter()
                last = text_id
                words.update(line.split(" "))
            if ended:
                yield rows(ended)
        if words:
            yield rows([(last, words)])

    schema = T.StructType([lines.schema[id_column], T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])
    return lines.select(id_column, "value").mapInArrow(count, schema)


def batch_word_counts(texts: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, word, count) for the texts of one batch; lines split at LF and words at single spaces.

    Counts of several texts are only added up, which takes a shuffle of all words, if texts share an id.
    """
    counts = _neighbours_counted(text_lines(texts.select(id_column, text_column), text_column), id_column)
    if texts.groupBy(id_column).agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").isEmpty():
        return counts
    return counts.groupBy(id_column, "word").agg(F.sum("count").alias("count"))


def stream_word_counts(spark: SparkSession, folder: str, schema: T.StructType, output: str,
                       checkpoint: str, file_glob: str = "*.parquet", id_column: str = "doc_id",
                       text_column: str = "text", max_files_per_trigger: int | None = None,
                       trigger: dict | None = None) -> StreamingQuery:
    """Count words per text of every micro-batch read from ``folder``; append to ``output``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    texts = reader.parquet(folder)

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        # One folder per batch, replaced if the batch is replayed after a failure.
        batch_word_counts(batch, id_column, text_column).write.mode("overwrite").parquet(
            f"{output}/lote={batch_id}")

    return (texts.writeStream.foreachBatch(count_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
