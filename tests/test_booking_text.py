"""Booking text parsing against a line-by-line Python reading of the same rules."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from posada.sources.booking_text import LABELS, OUTPUT_COLUMNS, parse_booking_blocks
from tests.oracle import assert_same_rows

_INT = re.compile(r"[+-]?\d+")


def _parse_file(archivo, text):
    """Sequential reading of one file, the way a person would apply the rules by hand."""
    rows, block, number = [], None, 0

    def close():
        if block is not None and (block["id_reserva"] is not None or block["_any"]):
            rows.append(tuple([archivo, block["bloque"], block["id_reserva"],
                               *[block.get(c) for _, c, _ in LABELS], block["rechazada"]]))

    for raw in text.split("\n"):
        line = raw[:-1] if raw.endswith("\r") else raw
        line = line.strip(" \t")
        if line.startswith("* Reserva"):
            close()
            number += 1
            after = line.split("Reserva")[1]
            tokens = after.split()
            token = tokens[0].strip("*") if tokens else ""
            block = {"bloque": number, "id_reserva": int(token) if _INT.fullmatch(token) else None,
                     "rechazada": False, "_any": False}
            continue
        if block is None or line == "":
            continue
        if ":" not in line:
            block["rechazada"] = True
            continue
        label, value = (part.strip() for part in line.split(":", 1))
        for name, column, integer in LABELS:
            if label == name:
                block["_any"] = True
                if integer:
                    ok = _INT.fullmatch(value) is not None
                    block["rechazada"] |= not ok
                    block[column] = int(value) if ok else None
                else:
                    block[column] = value
    close()
    return rows


# Made-up booking files with the irregularities the parser must survive.
HAND_MADE = [
    ("a.txt", "preamble line\n* Reserva 7*\r\nID Cliente: 42\r\nFecha Llegada: 2024-02-27\r\n"
              "  * Reserva 8 *\n\tTipo Habitacion: Deluxe\nNotas: a: b\nTipo Habitacion: Suite\n"
              "Id Habitacion: 17\nID Restaurante: 3"),
    ("b.txt", "* Reserva x *\nID Cliente: abc\nsin dos puntos\n\n* Reserva\n* Reserva 9\n"
              "Id Cliente: 5\nPreferencias Comida:  Vegano \n* Reserva **\nFecha Salida: 2024-03-02\n"),
    ("c.txt", "no header at all\nID Cliente: 1\n"),
    ("d.txt", ""),
]


def test_hand_made_files(spark):
    df = spark.createDataFrame(HAND_MADE, "archivo string, contenido string")
    want = [row for archivo, text in HAND_MADE for row in _parse_file(archivo, text)]
    got = parse_booking_blocks(df).collect()
    assert_same_rows(got, want, "hand-made")
    assert parse_booking_blocks(df).columns == OUTPUT_COLUMNS
    by_key = {(r.archivo, r.bloque): r for r in got}
    assert by_key[("a.txt", 1)].id_reserva == 7 and by_key[("a.txt", 1)].id_cliente == 42
    assert by_key[("a.txt", 2)].tipo_habitacion == "Suite"
    assert by_key[("b.txt", 1)].rechazada and by_key[("b.txt", 1)].id_cliente is None
    assert ("b.txt", 2) not in by_key


def test_odd_lines_and_repeated_labels(spark):
    # Made-up text: repeated labels, carriage returns, other line breaks and missing values.
    text = ("* Reserva 1\nID Cliente: x\nID Cliente: 5\r\r\nFecha Llegada:\n* Reserva 2 Reserva 3\nTipo Habitacion : a \u0085\r\n \t\r\n"
            "ID Restaurante: 99999999999999999999\n\tNotas\t:b\n* Reserva 3\n \r \nId Habitacion: +7\n: 1")
    files = [("a", text), ("b", None), (None, "* Reserva 4")]
    found = parse_booking_blocks(spark.createDataFrame(files, "archivo string, contenido string")).collect()
    assert_same_rows(found, [("a", 1, 1, 5, "", None, None, None, None, None, True), ("a", 2, 2, None, None, None, "a\u0085", None, None, None, False),
                             ("a", 3, 3, None, None, None, None, None, 7, None, True), (None, 1, 4, *[None] * 7, False)], "odd lines")


def test_blocks_do_not_carry_their_file(spark):
    """Work on the whole text of a file for each of its blocks would grow with the square of its length."""
    files = spark.createDataFrame(HAND_MADE, "archivo string, contenido string")
    plan = parse_booking_blocks(files).where("rechazada")._jdf.queryExecution().optimizedPlan().toString()
    above, cut, _ = plan.partition("Generate posexplode")
    assert cut and "contenido" not in above


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sample_files(spark, data_root, folder):
    path = f"{data_root}/{folder}/reserva_textos.parquet"
    want = [row for r in pq.read_table(path).to_pylist() for row in _parse_file(r["archivo"], r["contenido"])]
    assert_same_rows(parse_booking_blocks(spark.read.parquet(path)).collect(), want, folder)


def _write_files(folder, named_texts):
    import os
    names = {}
    for i, (archivo, text) in enumerate(named_texts):
        path = os.path.join(folder, f"f{i:05d}.txt")
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(text)
        names[f"f{i:05d}.txt"] = archivo
    return names


@pytest.mark.parametrize("folder", ["hand-made", "sf0.01", "odd"])
def test_split_files_give_the_same_rows(spark, data_root, folder, tmp_path):
    from pyspark.sql import functions as F

    from posada.sources.booking_text import parse_booking_files
    if folder == "hand-made":
        texts = HAND_MADE
    else:
        texts = [(r["archivo"], r["contenido"])
                 for r in pq.read_table(f"{data_root}/{folder}/reserva_textos.parquet").to_pylist()]
    names = _write_files(str(tmp_path), texts)
    want = [row for archivo, text in texts for row in _parse_file(archivo, text)]
    previous = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes",
                                               "spark.sql.files.openCostInBytes")}
    try:
        # Splits far smaller than one file, so every file is read by several tasks.
        spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        parsed = parse_booking_files(spark, str(tmp_path))
        raw_splits = spark.read.option("lineSep", "\n* Reserva").text(str(tmp_path)).rdd.getNumPartitions()
        assert raw_splits > len(texts)
        rows = parsed.withColumn("archivo", F.regexp_extract("archivo", r"([^/]+)$", 1)).collect()
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    got = [(names[r.archivo], *tuple(r)[1:]) for r in rows]
    assert_same_rows(got, want, folder)
