"""Booking text files: blocks opened by a ``* Reserva <id>`` line, then ``label: value`` lines.

Parsing stays inside Spark's expression engine. A file's text is cut into
blocks on line-anchored headers (a regular-expression split that keeps the
header with its block), the blocks are numbered by position, and each block's
fields are taken with array functions over its lines; no Python runs per row.

Rules:

* lines split at LF, a trailing CR is dropped, lines are stripped of spaces
  and tabs; a stripped line starting ``* Reserva`` opens a block;
* the block id is the first token after ``Reserva`` with ``*`` stripped,
  NULL unless an integer; text before the first header is ignored;
* other non-blank lines split at the first colon into stripped label and
  value; the seven known labels (case-sensitive) fill their columns, others
  are ignored, and a repeated label keeps its last value;
* a block is ``rechazada`` when it has a non-blank line without a colon or a
  non-integer value for an integer label (that field is NULL);
* a block with no id and no known field gives no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HEADER = "* Reserva"

#: Known labels and the columns they fill, in output order.
LABELS = [
    ("ID Cliente", "id_cliente", True),
    ("Fecha Llegada", "fecha_llegada", False),
    ("Fecha Salida", "fecha_salida", False),
    ("Tipo Habitacion", "tipo_habitacion", False),
    ("Preferencias Comida", "preferencias_comida", False),
    ("Id Habitacion", "id_habitacion", True),
    ("ID Restaurante", "id_restaurante", True),
]

OUTPUT_COLUMNS = ["archivo", "bloque", "id_reserva", *[c for _, c, _ in LABELS], "rechazada"]

_INTEGER = r"\A[+-]?\d+\z"
_BLOCK_START = r"\n[ \t]*(?=\* Reserva)"
_STARTS_WITH_HEADER = r"^[ \t]*\* Reserva"


def _strip_line(line: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(line, r"\r$", ""), r"^[ \t]+|[ \t]+$", "")


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _has_label(*labels: str):
    """Predicate for lines, cut into label and value, that carry one of ``labels``."""
    return lambda line: line["label"].isin(*labels)


def _as_long(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def _parse_blocks(blocks: DataFrame) -> DataFrame:
    """Typed rows from ``(archivo, bloque, _text)``, one block of text per row.

    Every line is cut into label and value once. The fields come out of a generator, so that
    filters on them don't have a block parsed again.
    """
    blocks = blocks.select("archivo", "bloque", F.transform(F.split("_text", "\n", -1), _strip_line).alias("_lines"))
    body = F.slice(F.col("_lines"), 2, F.greatest(F.size("_lines") - 1, F.lit(0)))
    blocks = blocks.select("archivo", "bloque", F.col("_lines")[0].alias("_header"), F.filter(body, lambda ln: ln != F.lit("")).alias("_body"))
    labelled = F.transform(F.filter("_body", lambda ln: F.instr(ln, ":") > 0), lambda ln: F.struct(
        _strip(F.substring_index(ln, ":", 1)).alias("label"), _strip(F.substr(ln, F.instr(ln, ":") + 1)).alias("value")))
    known = F.filter(labelled, _has_label(*[label for label, _, _ in LABELS]))
    blocks = blocks.select("archivo", "bloque", "_header", F.exists("_body", lambda ln: F.instr(ln, ":") == 0).alias("_no_colon"), known.alias("_known"))

    header = F.col("_header")
    after = F.substring_index(F.substr(header, F.instr(header, "Reserva") + F.lit(7)), "Reserva", 1)
    token = F.regexp_replace(F.regexp_extract(after, r"^\s*(\S+)", 1), r"^\*+|\*+$", "")
    is_integer = _has_label(*[label for label, _, integer in LABELS if integer])
    bad_integer = F.exists("_known", lambda line: is_integer(line) & ~line["value"].rlike(_INTEGER))
    fields = []
    for label, column, integer in LABELS:
        last = F.try_element_at(F.filter("_known", _has_label(label)), F.lit(-1))["value"]
        fields.append((_as_long(last) if integer else last).alias(column))
    row = F.struct(_as_long(token).alias("id_reserva"), *fields, (F.col("_no_colon") | bad_integer).alias("rechazada"), (F.size("_known") > 0).alias("_any"))
    return (blocks.select("archivo", "bloque", F.inline(F.array(row)))
            .where(F.col("id_reserva").isNotNull() | F.col("_any")).select(*OUTPUT_COLUMNS))


def parse_booking_blocks(textos: DataFrame) -> DataFrame:
    """One typed row per booking block of each ``(archivo, contenido)`` file."""
    # A file's start is looked at before its text is cut; beside the generator, that would be done for every block.
    blocks = (textos.select("archivo", "contenido", F.col("contenido").rlike(_STARTS_WITH_HEADER).alias("_first"))
              .select("archivo", "_first", F.posexplode(F.split("contenido", _BLOCK_START, -1)).alias("_pos", "_text"))
              .where(F.col("_first") | (F.col("_pos") > 0))
              .select("archivo", (F.col("_pos") + F.col("_first").cast("int")).cast("int").alias("bloque"),
                      "_text"))
    return _parse_blocks(blocks)


def parse_booking_files(spark: SparkSession, path: str) -> DataFrame:
    """Parse booking text files read directly, letting Spark split large files.

    Records are cut at ``\n* Reserva`` (Hadoop's line reader with a custom
    separator), so a file larger than one split is read by several tasks; each
    record except the first of its file lost the separator and gets its header
    prefix back. Indented headers, which the separator does not match, are cut
    inside each record as in ``parse_booking_blocks``. Blocks are numbered
    without gathering a file in one task: each split counts its blocks, a
    prefix sum over the (few) splits of a file gives each split's offset, and
    a running count inside the split (ordered by read position) gives the rest.
    Returns the same rows as ``parse_booking_blocks`` on the files' contents.
    """
    records = (spark.read.option("lineSep", "\n" + HEADER).text(path)
               .select(F.input_file_name().alias("archivo"), F.input_file_block_start().alias("_split"),
                       F.monotonically_increasing_id().alias("_row"), F.col("value").alias("_record")))
    in_split = Window.partitionBy("archivo", "_split").orderBy("_row")
    file_first = (F.col("_split") == 0) & (F.row_number().over(in_split) == 1)
    text = F.when(file_first, F.col("_record")).otherwise(F.concat(F.lit(HEADER), F.col("_record")))
    chunks = (records.select("archivo", "_split", "_row", file_first.alias("_file_first"), text.alias("_t"))
              .select("archivo", "_split", "_row",
                      (F.col("_file_first") & ~F.col("_t").rlike(_STARTS_WITH_HEADER)).alias("_preamble"),
                      F.split("_t", _BLOCK_START, -1).alias("_chunks")))
    counted = chunks.select(
        "archivo", "_split", "_row", "_preamble", "_chunks",
        (F.size("_chunks") - F.col("_preamble").cast("int")).alias("_n"))
    before_in_split = F.coalesce(F.sum("_n").over(in_split.rowsBetween(Window.unboundedPreceding, -1)),
                                 F.lit(0))
    per_split = counted.groupBy("archivo", "_split").agg(F.sum("_n").alias("_split_blocks"))
    earlier_splits = Window.partitionBy("archivo").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.select("archivo", "_split",
                               F.coalesce(F.sum("_split_blocks").over(earlier_splits), F.lit(0)).alias("_offset"))
    numbered = (counted.withColumn("_before", before_in_split).join(offsets, ["archivo", "_split"])
                .select("archivo", (F.col("_offset") + F.col("_before")).alias("_base"), "_preamble",
                        F.posexplode("_chunks").alias("_pos", "_text"))
                .where(~(F.col("_preamble") & (F.col("_pos") == 0)))
                .select("archivo",
                        (F.col("_base") + F.col("_pos") + 1 - F.col("_preamble").cast("int")).cast("int")
                        .alias("bloque"), "_text"))
    return _parse_blocks(numbered)


def scan_booking_files(spark: SparkSession, path: str) -> DataFrame:
    """``(archivo, contenido)`` for booking text files: each file whole, so block order is kept."""
    return (spark.read.option("wholetext", "true").text(path)
            .select(F.input_file_name().alias("archivo"), F.col("value").alias("contenido")))
