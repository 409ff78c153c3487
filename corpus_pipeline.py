"""From raw documents to packed training sequences, stage by stage.

``run(spark, data_dir)`` reads ``documents.parquet`` and ``benchmark.parquet`` below ``data_dir``.
Each stage works on what the one before it kept and is written before the next one reads it.
All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posada.llm import language, leaks, packing, repeated_lines, set_join
from posada.llm.encoding import rank_file
from posada.llm.jobs import table
from posada.sources.staging import staged


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the labelled languages.

    Texts that are null, have no letter or are far less likely than the labelled ones go. What is
    likely is learnt from all labelled documents.
    """
    predicted = language.predict(docs.drop("lang_pred", "score", "familiar"), language.train(docs, per_language=None))
    return predicted.where("familiar").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of three or more lines that an earlier one has."""
    return repeated_lines.drop_repeated_passages(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group that 80 % common five-word n-grams link.

    Rows that repeat an id stay together or go together; a row without an id always stays.
    """
    others = set_join.link_similar(docs).where(F.col("doc_id") != F.col("component_id"))
    return docs.join(others.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, reworded or not."""
    return leaks.drop_leaked(docs, table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 2048."""
    return packing.pack_documents(docs, rank_file(), with_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("repeated passages", drop_repeated_passages),
    ("similar documents", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the packed pieces."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir))
    return docs
