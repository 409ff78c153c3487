"""Turning landed data into topic messages: bookings, guest documents and menu-dish pairs.

A message is an unkeyed UTF-8 JSON object built with ``to_json`` (NULL
fields written as JSON null), so encoding stays in the JVM and decoding the
value with the topic's reader gives the row back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.plans.menus import menu_dish_pairs
from posada.plans.messages import BOOKING_FIELDS, GUEST_FIELDS, MENU_DISH_FIELDS
from posada.schemas import TOPIC_BOOKINGS, TOPIC_GUESTS, TOPIC_MENUS
from posada.sources.booking_text import parse_booking_blocks

_KEEP_NULLS = {"ignoreNullFields": "false"}


def json_value(*columns) -> F.Column:
    """JSON object of ``columns`` with NULLs kept as JSON null."""
    return F.to_json(F.struct(*columns), _KEEP_NULLS)


def booking_messages(textos: DataFrame, staging: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``(messages, rejected)``: one booking message per accepted block, and the rejected blocks.

    With ``staging``, a new folder, the blocks are parsed into it once and both results read them there.
    """
    blocks = parse_booking_blocks(textos)
    if staging is not None:
        blocks.write.parquet(staging)
        blocks = textos.sparkSession.read.schema(blocks.schema).parquet(staging)
    messages = (blocks.where(~F.col("rechazada"))
                .select("archivo", "bloque", F.lit(TOPIC_BOOKINGS).alias("topic"),
                        json_value(*BOOKING_FIELDS).alias("value")))
    return messages, blocks.where(F.col("rechazada"))


def guest_messages(clientes: DataFrame) -> DataFrame:
    """One guest message per document row, repeats included."""
    return clientes.select("id_cliente", F.lit(TOPIC_GUESTS).alias("topic"),
                           json_value(*GUEST_FIELDS).alias("value"))


def _as_text(column: str, dtype: str) -> F.Column:
    c = F.col(column)
    if dtype == "boolean":
        return F.when(c, F.lit("True")).when(~c, F.lit("False"))
    return c.cast("string")


def menu_dish_messages(menus: DataFrame, platos: DataFrame, relaciones: DataFrame) -> DataFrame:
    """One message per menu-dish edge, every value sent as text (``True``/``False``, two decimals)."""
    pairs = menu_dish_pairs(menus, platos, relaciones)
    types = dict(pairs.dtypes)
    return pairs.select("id_menu", "id_plato", F.lit(TOPIC_MENUS).alias("topic"),
                        json_value(*[_as_text(c, types[c]).alias(c) for c in MENU_DISH_FIELDS]).alias("value"))
