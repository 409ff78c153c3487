"""Entry points of the document operators: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds ``documents.parquet`` and, where a job needs them, ``labels.parquet`` and
``benchmark.parquet``. Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posada.llm import collocations, digest_index, language, leaks, licences, packing, pieces, repeated_lines, secret_scan, set_join, token_lengths, toxicity
from posada.llm.encoding import rank_file
from posada.llm.sampling import held_out
from posada.session import run_folder
from posada.sources.staging import staged


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def token_length_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every encoded length as a context limit: documents over it, tokens kept and cut."""
    histogram = token_lengths.length_histogram(table(spark, data_dir, "documents"), rank_file())
    return token_lengths.context_limits(staged(histogram))  # read twice, tokenised once


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents, packed in order into sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), rank_file())


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    return secret_scan.secret_summary(secret_scan.find_secrets(table(spark, data_dir, "documents")))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays for its text, entered into a fresh digest index."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = digest_index.DigestIndex(spark, run_folder(spark, "text_digests"), buckets)
    return digest_index.deduplicate(table(spark, data_dir, "documents"), index)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, less the passages of three or more lines that occur earlier."""
    return repeated_lines.drop_repeated_passages(table(spark, data_dir, "documents"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licences.scan_licences(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from four fifths of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    model = language.train(docs.where(~held_out(F.col("doc_id"))))
    return (language.predict(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document with its toxic passages, learnt from four fifths of the labels."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, labels.where(~held_out(F.col("doc_id")))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest id that links of 85 % common four-word n-grams lead to."""
    return set_join.link_similar(table(spark, data_dir, "documents"), words=4, percent=85)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents, word for word or reworded."""
    return leaks.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and the digest of the text they decode to."""
    model = pieces.model_file()
    decoded = pieces.decode_pieces(pieces.encode_pieces(table(spark, data_dir, "documents").select("doc_id", "text"), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def telling_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words in each language that hold together best."""
    return collocations.mine_collocations(table(spark, data_dir, "documents"))
