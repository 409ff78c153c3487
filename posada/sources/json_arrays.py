"""JSON files that hold one array over many lines, read by several tasks.

JSON strings hold no raw line breaks, so every line starts outside of a string and the nesting
after it is the sum of the brackets up to there. Each split of a file adds up its own lines; sums
over the few splits of a file tell where each one starts. Lines between two places where only the
array itself is open belong together and are parsed as a list of elements. A task reads the lines
of its split in order and holds one such group at a time; only groups that reach over the edge of a
split are put together from several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Lines of one split that belong together, and the nesting after them. ``starts``: they are the
#: split's first; ``ends``: only the array itself is open after them.
GROUP = pa.schema({"file": pa.string(), "split": pa.int64(), "starts": pa.bool_(), "ends": pa.bool_(), "depth": pa.int64(), "text": pa.string()})
WHITE_SPACE = " \t\n\x0b\f\r"


def _opened(line: str) -> Column:
    """Brackets that a line opens less those it closes, apart from brackets inside strings."""
    bare = F.regexp_replace(F.regexp_replace(line, r"\\.", ""), r'"[^"]*"', "")
    opened = F.length(F.regexp_replace(bare, r"[^\[{]", "")) - F.length(F.regexp_replace(bare, r"[^\]}]", ""))
    return F.when(F.col(line).rlike(r"[\[\]{}]"), opened).otherwise(F.lit(0))


def _groups(lines: DataFrame, whole: bool) -> DataFrame:
    """The groups that lie inside of a split (``whole``), or the parts of groups at the edges of splits."""
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, text, starts, depth = (None, None), [], True, 0

        def batch_of(groups: list[tuple]) -> pa.RecordBatch:
            kept = [dict(zip(GROUP.names, group, strict=True)) for group in groups if whole == (group[3] and not group[2])]
            return pa.RecordBatch.from_pylist(kept, GROUP)

        for batch in batches:
            groups = []
            for file, split, value, opened, before in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if (file, split) != place:
                    if text:
                        groups.append((*place, starts, False, depth, "\n".join(text)))
                    place, text, starts, depth = (file, split), [], True, before
                text.append(value)
                depth += opened
                if depth == 1:
                    groups.append((*place, starts, True, depth, "\n".join(text)))
                    text, starts = [], False
            yield batch_of(groups)
        if text:
            yield batch_of([(*place, starts, False, depth, "\n".join(text))])

    return lines.select("file", "split", "value", "opened", "before").mapInArrow(
        joined, "file string, split long, starts boolean, ends boolean, depth long, text string")


def _across_splits(parts: DataFrame) -> DataFrame:
    """``file, text`` of the groups at the edges of splits, without the brackets of the array itself."""
    ends = F.col("ends").cast("int")
    in_file = Window.partitionBy("file").orderBy("split", F.desc("starts"))
    groups = (parts.withColumn("group", F.sum(ends).over(in_file) - ends).groupBy("file", "group")
              .agg(F.array_sort(F.collect_list(F.struct("split", ~F.col("starts"), "text", "depth"))).alias("parts")))
    text = F.array_join(F.col("parts.text"), "\n")
    text = F.when(F.col("group") == 0, F.regexp_replace(text, r"\A\s*\[", "")).otherwise(text)
    return groups.select("file", F.when(F.element_at("parts", -1)["depth"] == 0, F.regexp_replace(text, r"\]\s*\z", "")).otherwise(text).alias("text"))


def scan_json_array(spark: SparkSession, path: str) -> DataFrame:
    """``file, element``: every element of the top-level array in each file of ``path``, as a variant.

    Elements may span lines or share one. Blank files and empty arrays give no rows; a group of
    lines that is not valid JSON gives one row with a NULL element.
    """
    lines = (spark.read.text(path).select(F.input_file_name().alias("file"), F.input_file_block_start().alias("split"), "value")
             .withColumn("opened", _opened("value")))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy("file", "split").agg(F.sum("opened").alias("own"))
              .select("file", "split", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("before")))
    # One short row per split; as a broadcast, it leaves the lines in the order they are read.
    located = lines.join(F.broadcast(splits), ["file", "split"])
    groups = _groups(located, whole=True).select("file", "text").union(_across_splits(_groups(located, whole=False)))
    elements = groups.select("file", F.btrim("text", F.lit(WHITE_SPACE + ",")).alias("text")).where("text != ''")
    listed = F.try_parse_json(F.concat(F.lit("["), "text", F.lit("]")))
    return elements.select("file", F.explode_outer(F.try_variant_get(listed, "$", "array<variant>")).alias("element"))
