"""Counting jobs over plain text and headerless CSV: word counts and monthly booking counts.

These read the line-oriented exports that older batch tools consumed and
count with partial aggregation, so each task combines its own lines before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posada.functions import valid_date
from posada.sources.files import scan_csv_typed, sink_text_counts

#: Column order of the headerless booking export.
BOOKING_EXPORT = T.StructType([
    T.StructField("id_cliente", T.LongType()), T.StructField("fecha_llegada", T.StringType()),
    T.StructField("fecha_salida", T.StringType()), T.StructField("tipo_habitacion", T.StringType()),
    T.StructField("preferencias_comida", T.StringType()), T.StructField("id_restaurante", T.LongType()),
])


def text_lines(texts: DataFrame, column: str = "text") -> DataFrame:
    """Split texts into lines at LF; a final LF adds no line. Keeps the other columns."""
    kept = [c for c in texts.columns if c != column]
    body = F.regexp_replace(F.col(column), r"\n\z", "")
    return texts.where(F.col(column).isNotNull()).select(*kept, F.explode(F.split(body, "\n", -1)).alias("value"))


def word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """Words split at every single space, case and punctuation kept; empty tokens count."""
    return (lines.select(F.explode(F.split(F.col(column), " ", -1)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def bookings_by_month_of_year(lines: DataFrame, column: str = "value") -> DataFrame:
    """Count ``id,date`` lines by the raw month token of the date, years merged.

    Trailing commas are ignored; a line counts when it then has exactly two
    fields and the date, without trailing dashes, has exactly three dash parts.
    The month is the middle part as written, unvalidated.
    """
    fields = F.split(F.regexp_replace(F.col(column), ",+$", ""), ",", -1)
    return (lines.select(fields.alias("_f"))
            .where(F.size("_f") == 2)
            .select(F.split(F.regexp_replace(F.get("_f", 1), "-+$", ""), "-", -1).alias("_p"))
            .where(F.size("_p") == 3)
            .groupBy(F.get("_p", 1).alias("mes")).agg(F.count(F.lit(1)).alias("count")))


def write_month_counts(counts: DataFrame, path: str) -> DataFrame:
    """Write ``mes<TAB>count`` text lines to ``path`` (replacing it) and return the lines read back."""
    sink_text_counts(counts, path, "mes", "count", style="tsv")
    return counts.sparkSession.read.text(path)


def read_booking_export(spark: SparkSession, path: str) -> DataFrame:
    """The headerless booking CSV, read by position."""
    return scan_csv_typed(spark, path, BOOKING_EXPORT)


def bookings_by_guest_month(export: DataFrame) -> DataFrame:
    """Rows per guest and arrival month number (1-12, years merged); invalid arrivals are dropped."""
    arrival = valid_date("fecha_llegada")
    return (export.where(arrival.isNotNull())
            .groupBy("id_cliente", F.month(arrival).alias("month"))
            .agg(F.count(F.lit(1)).alias("total_sales_amount")))


#: DuckDB reading of ``word_count`` over the document texts.
WORD_COUNT_SQL = r"""
WITH l AS (SELECT unnest(string_split(regexp_replace(text, '\n$', ''), chr(10))) AS line
           FROM documents WHERE text IS NOT NULL)
SELECT w AS word, count(*) AS count FROM (SELECT unnest(string_split(line, ' ')) AS w FROM l) GROUP BY w
"""

#: DuckDB reading of the per-document counts of the word-count stream.
STREAM_WORD_COUNT_SQL = r"""
WITH l AS (SELECT doc_id, unnest(string_split(regexp_replace(text, '\n$', ''), chr(10))) AS line
           FROM documents WHERE text IS NOT NULL)
SELECT doc_id, w AS word, count(*) AS count
FROM (SELECT doc_id, unnest(string_split(line, ' ')) AS w FROM l) GROUP BY doc_id, w
"""
