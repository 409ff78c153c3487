"""Merge the many small files of a lake folder into few large ones while others read it.

The large files are written beside the small ones, out of sight of readers. Then a single small file is
added that names all files now replaced. Whoever reads through ``live_files`` sees the old set until
that moment and the new set from then on; a run that breaks off earlier has changed nothing.
Replaced files stay where they are, for the folder's retention rule to remove.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

#: Size that the merged files should have.
FILE_BYTES = 256 * 2**20
#: Below the folder; names that begin so are ignored by readers.
_MERGED, _RECORDS = "_merged", "_replaced"
_RECORD = "replaced string, folder string"


def _below(spark: SparkSession, path: str) -> list[str]:
    return spark.read.format("binaryFile").load(path).inputFiles()


def _replacements(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """(replaced file, folder of the files that replace it) of all merges that were completed."""
    try:
        return [tuple(row) for row in spark.read.schema(_RECORD).parquet(f"{root}/{_RECORDS}").collect()]
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def is_merged(spark: SparkSession, root: str) -> bool:
    """Whether some files of ``root`` have been replaced, so that it must be read through ``live_files``."""
    return bool(_replacements(spark, root))


def live_files(spark: SparkSession, root: str) -> list[str]:
    """The files that together hold every row of the folder ``root`` once. Names only, as any read of a folder lists them."""
    replacements = _replacements(spark, root)
    folders = {folder for _, folder in replacements}
    replaced = {name for name, _ in replacements}
    files = [*_below(spark, root), *(name for folder in sorted(folders) for name in _below(spark, f"{root}/{_MERGED}/{folder}"))]
    return [name for name in files if name not in replaced]


def merge_files(spark: SparkSession, root: str, fmt: str = "text", rewrite: Callable[[DataFrame], DataFrame] | None = None,
                file_bytes: int = FILE_BYTES) -> int:
    """Replace the live files of ``root`` by files of about ``file_bytes``; return how many there are then.

    As ``text``, lines of JSON or text go over unchanged, byte for byte; other formats are read
    and written row by row. ``rewrite`` may leave out rows that no reader needs any more.
    Nothing is written where there is nothing to merge. One merge runs on a folder at a time;
    writers may go on adding files.
    """
    old = live_files(spark, root)
    if len(old) < 2:
        return len(old)
    size = spark.read.format("binaryFile").load(old).selectExpr("sum(length)").first()[0]
    options = {"lineSep": "\n"} if fmt == "text" else {}
    rows = spark.read.format(fmt).options(**options).load(old)
    folder, files = uuid.uuid4().hex, math.ceil(size / file_bytes) or 1
    if files >= len(old) and rewrite is None:
        return len(old)
    (rewrite or (lambda df: df))(rows).coalesce(files).write.format(fmt).options(**options).save(f"{root}/{_MERGED}/{folder}")
    record = spark.createDataFrame([(name, folder) for name in old], _RECORD).coalesce(1)
    record.write.mode("append").parquet(f"{root}/{_RECORDS}")
    return len(live_files(spark, root))
