"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from posada.llm.sampling import bounded_sample
from posada.llm.words import mixed
from posada.sources.staging import staged

UNDETERMINED = "und"
ORDERS = (1, 2, 3)
#: Hashed features; one more row stands for n-grams that would cross from one text to the next.
BUCKETS = 1 << 16
SMOOTHING = 0.5
#: About so many documents per language train the model, unless it is to learn from all.
SAMPLE_PER_LANGUAGE = 4_000
SAMPLE_TASKS = 16
#: A text is unfamiliar when its letters are less likely than those of the training texts by more than
#: FOREIGN (mean log-probability of an n-gram) plus CHANCE over the square root of the places looked at.
FOREIGN, CHANCE = 1.5, 6.0
SLICE_CHARS = 500_000

_LETTER = regex.compile(r"\p{L}")


@dataclass
class Model:
    languages: list[str]
    log_probability: np.ndarray  # languages x (BUCKETS + 1)
    log_prior: np.ndarray
    usual: np.ndarray  # mean log-probability of an n-gram of letters in the training texts, by language


def slices(texts: list[str | None]) -> Iterator[list[str]]:
    """Lower-case texts in groups of about SLICE_CHARS characters; one longer text is a group."""
    held, size = [], 0
    for text in texts:
        held.append((text or "").lower())
        size += len(held[-1])
        if size >= SLICE_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature of every n-gram that starts at every character, as orders x characters, and the texts' offsets."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    offsets = np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), np.int64))])
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(points))
    grams = np.full((len(ORDERS), len(points)), BUCKETS, np.int32)
    rolling = np.zeros(len(points), np.uint64)
    for k, order in enumerate(ORDERS):
        if len(points) < order:
            break
        rolling = rolling[:len(points) - order + 1] * np.uint64(1_000_003) + points[order - 1:] + np.uint64(order)
        hashed = (mixed(rolling) & np.uint64(BUCKETS - 1)).astype(np.int32)
        grams[k, :len(hashed)] = np.where(left[:len(hashed)] >= order, hashed, BUCKETS)
    return grams, offsets


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.fromiter((chr(point).isalpha() for point in range(0x110000)), bool, 0x110000)


def among_letters(texts: list[str]) -> np.ndarray:
    """For every character whether the longest n-gram from there on has letters only."""
    letter = letters()[np.frombuffer("".join([*texts, " " * (max(ORDERS) - 1)]).encode("utf-32-le", "surrogatepass"), np.uint32)]
    length = len(letter) - max(ORDERS) + 1
    return np.logical_and.reduce([letter[k:k + length] for k in range(max(ORDERS))])


def train(labelled: DataFrame, per_language: int | None = SAMPLE_PER_LANGUAGE) -> Model:
    """Learn from ``doc_id, text, lang`` rows; rows with a null text or language are left out.

    At most about ``per_language`` documents of each language are read, all of them if it is None; the
    counts that reach the driver are bounded by languages times BUCKETS.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}  # counts of all n-grams and of those among letters
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts = totals.setdefault(lang, np.zeros((2, BUCKETS + 1), np.int64))
                for part in slices([text]):
                    grams = features(part)[0]
                    np.add.at(counts[0], grams.ravel(), 1)
                    np.add.at(counts[1], grams[:, among_letters(part)].ravel(), 1)
        for lang, counts in totals.items():
            seen = np.flatnonzero(counts[0, :BUCKETS])
            yield pa.record_batch({"lang": [lang] * len(seen), "bucket": seen, "n": counts[0, seen], "among_letters": counts[1, seen]})

    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    learnt = rows.select("lang", "text")
    if per_language is not None:
        sample = bounded_sample(rows.select("doc_id", "text", "lang"), "lang", per_language)
        learnt = staged(sample.select("lang", "text").repartition(SAMPLE_TASKS))
    counts = (learnt.mapInArrow(count, "lang string, bucket long, n long, among_letters long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n"), F.sum("among_letters").alias("among_letters")).toPandas())
    documents = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), BUCKETS + 1), SMOOTHING)
    at = counts["lang"].map(languages.index).to_numpy(np.int64), counts["bucket"].to_numpy(np.int64)
    table[at] += counts["n"]
    log_probability = np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)
    log_probability[:, BUCKETS] = 0
    prior = np.array([documents[x] for x in languages], float)
    seen = np.zeros_like(table)
    seen[at] = counts["among_letters"]
    usual = (seen * log_probability).sum(axis=1) / np.maximum(seen.sum(axis=1), 1)
    return Model(languages, log_probability, np.log(prior / prior.sum()) if len(prior) else prior, usual)


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score``, its posterior probability, and ``familiar``.

    ``familiar`` is false when the text's letters are far less likely in that language than those of
    the training texts, as in a language that the model never learnt, and where ``lang_pred`` is ``und``.

    Only ``text`` is looked at, whole. A text that is null or has no letter is ``und`` with
    score 0, and so is every text when the model knows no language. Columns of these names are
    replaced; an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    known = docs.drop("lang_pred", "score", "familiar")
    at = known.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            best, sure, familiar = [], [], []
            for texts in slices(batch.column(at).to_pylist()):
                grams, offsets = features(texts)
                inner = among_letters(texts)
                places = np.concatenate([[0], np.cumsum(inner)])
                places = places[offsets[1:]] - places[offsets[:-1]]
                sums, likely = np.empty((2, len(model.languages), len(texts)))
                for k, table in enumerate(model.log_probability):
                    each = table[grams].sum(axis=0, dtype=np.float64)
                    running = np.concatenate([[0.0], np.cumsum(each)])
                    sums[k] = running[offsets[1:]] - running[offsets[:-1]] + model.log_prior[k]
                    running = np.concatenate([[0.0], np.cumsum(each * inner)])
                    likely[k] = (running[offsets[1:]] - running[offsets[:-1]]) / np.maximum(places, 1) / len(ORDERS) - model.usual[k]
                has_letter = np.array([_LETTER.search(text) is not None for text in texts])
                if not model.languages:
                    has_letter[:] = False
                    sums = likely = np.zeros((1, len(texts)))
                odds = np.exp(sums - sums.max(axis=0))
                likely = likely[sums.argmax(axis=0), np.arange(len(texts))]
                familiar.append(has_letter & ((places == 0) | (likely >= -FOREIGN - CHANCE / np.sqrt(np.maximum(places, 1)))))
                best += [model.languages[k] if ok else UNDETERMINED for k, ok in zip(odds.argmax(axis=0), has_letter)]
                sure.append(np.where(has_letter, 1 / odds.sum(axis=0), 0.0))
            columns = [*batch.columns, pa.array(best, pa.string()), pa.array(np.concatenate(sure or [np.empty(0)])),
                       pa.array(np.concatenate(familiar or [np.empty(0, bool)]))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score", "familiar"])

    schema = StructType([*known.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("familiar", BooleanType())])
    return known.mapInArrow(score, schema)
