"""Types and fill of columns whose schema nobody gave, judged by all their values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from posada.functions import valid_date

WHOLE, DECIMAL, BOOLEAN, DATE, TEXT = "entero", "decimal", "booleano", "fecha", "texto"


def _text_fits() -> dict[str, Column]:
    """For each type, in order of preference, whether the text ``valor`` is written as one."""
    value = F.col("valor")
    return {WHOLE: value.rlike(r"\A-?\d+\z") & value.try_cast("bigint").isNotNull(),
            DECIMAL: value.rlike(r"\A-?(\d+\.?\d*|\.\d+)\z"),
            BOOLEAN: F.lower(value).isin("true", "false"),
            DATE: valid_date(value).isNotNull()}


def _kind_fits() -> dict[str, Column]:
    """The same for values that carry their JSON kind in ``clase``."""
    kind = F.col("clase")
    return {WHOLE: kind == "BIGINT", DECIMAL: (kind == "BIGINT") | kind.startswith("DECIMAL") | (kind == "DOUBLE"), BOOLEAN: kind == "BOOLEAN"}


def _by_column(different: DataFrame, fits: dict[str, Column], *more: Column) -> DataFrame:
    """``columna, n, tipo, llenos, distintos`` and ``more`` from the different values (columna, valor, n and what ``fits`` names).

    Only non-empty values are judged. Whether a type fits is true of all of them or of none, in
    whatever order and parts they are looked at.
    """
    filled = F.col("valor") != ""
    kind = F.coalesce(*[F.when(F.bool_and(F.when(filled, F.col(name))), F.lit(name)) for name in fits], F.lit(TEXT))
    return different.groupBy("columna").agg(F.sum("n").alias("n"), kind.alias("tipo"), F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).alias("llenos"),
                                            F.count_if(filled).alias("distintos"), *more)


def profile_texts(df: DataFrame) -> DataFrame:
    """``columna, tipo, filas, vacios, distintos`` of every column of ``df``, all read as text.

    ``tipo`` is the first of whole number, decimal, boolean and calendar date that fits every
    non-empty value, else text. Empty means NULL or no character; white space is a value.
    Equal values are counted before they are judged, so each is judged once.
    """
    names = df.sparkSession.createDataFrame([(name,) for name in df.columns], "columna string")
    pairs = F.array(*[F.struct(F.lit(name).alias("columna"), F.col(f"`{name}`").cast("string").alias("valor")) for name in df.columns])
    different = df.select(F.inline(pairs)).groupBy("columna", "valor").agg(F.count(F.lit(1)).alias("n"))
    fits = _text_fits()
    found = _by_column(different.select("*", *[fit.alias(name) for name, fit in fits.items()]), fits)
    return (names.join(found, "columna", "left").select("columna", F.coalesce("tipo", F.lit(TEXT)).alias("tipo"), F.coalesce("n", F.lit(0)).alias("filas"),
                                                        F.coalesce(F.col("n") - F.col("llenos"), F.lit(0)).alias("vacios"),
                                                        F.coalesce("distintos", F.lit(0)).alias("distintos")))


def profile_elements(elements: DataFrame) -> DataFrame:
    """The same for the fields of JSON objects in the variant column ``element``, judged by their JSON kind.

    The columns are all fields that occur; an object without one has an empty value there. The
    elements are read once: each counts with its first field, or with a row of its own if it has none.
    """
    fields = elements.select("element").lateralJoin(elements.sparkSession.tvf.variant_explode_outer(F.col("element").outer()))
    values = fields.select(F.col("key").alias("columna"), F.when(F.col("key").isNotNull(), F.try_variant_get("value", "$", "string")).alias("valor"),
                           F.schema_of_variant("value").alias("clase"), "pos")
    fits = _kind_fits()
    different = (values.select("columna", "valor", "pos", *[fit.alias(name) for name, fit in fits.items()]).groupBy("columna", "valor")
                 .agg(F.count("pos").alias("n"), F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("elementos"),
                      *[F.bool_and(name).alias(name) for name in fits]))
    found = _by_column(different, fits, F.sum("elementos").alias("elementos"))
    return (found.withColumn("filas", F.sum("elementos").over(Window.partitionBy())).where("n > 0")
            .select("columna", "tipo", "filas", (F.col("filas") - F.col("llenos")).alias("vacios"), "distintos"))
