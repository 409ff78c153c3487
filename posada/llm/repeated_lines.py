"""Remove passages of three or more lines that already occurred earlier in the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posada.sources.staging import staged

WINDOW_LINES = 3


def line_windows(rows: DataFrame) -> DataFrame:
    """``_row, doc_id, at, window``: a digest of every three consecutive lines of ``rows.text``.

    White space around a line doesn't count. Windows of blank lines are left out,
    as are texts of fewer than three lines.
    """
    lines = F.transform(F.split("text", "\n"), lambda line: F.md5(F.trim(F.regexp_replace(line, r"\s+", " "))))
    blank = F.md5(F.lit(""))
    hashed = rows.select("_row", "doc_id", lines.alias("lines")).where(F.size("lines") >= WINDOW_LINES)
    starts = F.sequence(F.lit(0), F.size("lines") - WINDOW_LINES)
    windows = F.transform(starts, lambda i: F.slice("lines", i + 1, WINDOW_LINES))
    return (hashed.select("_row", "doc_id", F.posexplode(windows).alias("at", "three"))
            .where(F.exists("three", lambda line: line != blank))
            .select("_row", "doc_id", "at", F.md5(F.concat_ws("", "three")).alias("window")))


def uncovered(lines: Column, starts: Column) -> Column:
    """The text between the windows that begin at the line numbers ``starts``, which rise.

    Overlapping windows leave nothing between them, so each run of them is cut out as one range.
    """
    def between(line: Column, start: Column, following: Column) -> Column:
        return F.slice(line, start + WINDOW_LINES + 1, F.greatest(following - start - WINDOW_LINES, F.lit(0)))

    # An array of one holds the lines, so that the text is split once and not for every range.
    return F.transform(F.array(lines), lambda line: F.array_join(F.flatten(F.zip_with(
        F.concat(F.array(F.lit(-WINDOW_LINES)), starts), F.concat(starts, F.array(F.size(line))),
        lambda start, following: between(line, start, following))), "\n"))[0]


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with the same columns, less every line inside a repeated three-line window.

    The first occurrence of a window stays: smallest ``doc_id`` (null last), then the earlier row
    and position. Later occurrences, in the same text or another, are removed; windows overlap, so
    a repeated passage goes as a whole. Rows left without any text are dropped; null, empty and
    shorter texts stay as they are. Rows equal in ``doc_id`` and text are one document here. The column
    ``n_chars``, where there is one, is brought up to date. An empty table stays empty.
    """
    names = docs.columns
    numbered = docs.withColumn("_row", F.concat_ws(":", F.col("doc_id").cast("string"),
                                                   F.xxhash64(F.col("text").cast("string")).cast("string")))
    windows = staged(line_windows(numbered.select("_row", "doc_id", F.col("text").cast("string").alias("text"))))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row", "at")
    repeated = staged(windows.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                      .where("n > 1").select("window", "first"))
    later = windows.join(repeated, "window").where(place > F.col("first"))
    covered = later.groupBy("_row").agg(F.array_sort(F.collect_set("at")).alias("_covered"))
    rest = F.when(F.col("_covered").isNull(), F.col("text")).otherwise(uncovered(F.split("text", "\n"), F.col("_covered")))
    result = (numbered.join(covered.hint("shuffle_hash"), "_row", "left").withColumn("text", rest)
              .where(F.col("_covered").isNull() | F.col("text").rlike(r"\S")))
    if "n_chars" in names:
        result = result.withColumn("n_chars", F.when(F.col("_covered").isNull(), F.col("n_chars"))
                                   .otherwise(F.length("text").cast(docs.schema["n_chars"].dataType)))
    return result.select(*names)
