"""Toxic passages as maximum-scoring segments of token log-odds.

Every token has the log-odds of standing in a toxic text, under a Dirichlet prior, less a
drift that makes ordinary text score below zero. Passages of unusually high total are found
in linear time. How high is unusual follows from extreme-value theory: the best segment of n
ordinary tokens is Gumbel-distributed around log(K n) / lambda.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.llm.sampling import bounded_sample
from posada.sources.staging import staged
from posada.llm.words import ALPHANUMERIC, find_words, hash_words, text_slices

#: A token is the longest of these that the model knows: the word, or its first 6 or 4 bytes.
PREFIXES = (4, 6, None)
#: Texts that the Dirichlet prior adds to each token's, toxic at the rate of all.
PRIOR_TEXTS = 20.0
DRIFT = 1.0
#: Least evidence of a passage: ordinary texts of the same length have one so high in 1 of 20 cases.
SIGNIFICANT = 3.0
#: Evidence is kept between this and its opposite.
LEAST_EVIDENCE = -20.0
#: Texts that a token must occur in to be known.
LEAST_TEXTS = 4
#: About so many labelled documents of each class train the model.
SAMPLE_PER_CLASS = 10_000
SLOTS = 1 << 20
PASSAGES = "passages array<struct<first_word:long,last_word:long,evidence:double>>"


@dataclass
class Model:
    keys: np.ndarray
    odds: np.ndarray
    scale: float = 1.0  # lambda
    log_k: float = 0.0
    slope: float = 1.0
    offset: float = 0.0


def token_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    for length in PREFIXES:
        yield hash_words(data, starts, ends if length is None else np.minimum(ends, starts + length)) ^ np.uint64(length or 0)


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first, last, score), in one pass over the positive scores."""
    total = np.cumsum(scores)
    found: list[tuple[int, int, float, float]] = []  # first, last, total before, total after
    for i in np.flatnonzero(scores > 0).tolist():
        first, low, high = i, float(total[i] - scores[i]), float(total[i])
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= low:
                j -= 1
            if j < 0 or found[j][3] >= high:
                break
            first, low = found[j][0], found[j][2]  # the segment grows back to the start of this one
            del found[j:]
            j -= 1
        found.append((first, i, low, high))
    return [(first, last, high - low) for first, last, low, high in found]


def scored_texts(texts: pa.Array, model: Model) -> Iterator[np.ndarray]:
    """The scores of each text's tokens."""
    for _, data, offsets in text_slices(texts):
        starts, ends, first = find_words(data, offsets, ALPHANUMERIC)
        scores = np.full(len(starts), -DRIFT)
        for hashes in token_hashes(data, starts, ends):
            slots = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
            scores = np.where(model.keys[slots] == hashes, model.odds[slots], scores)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            yield scores[a:b]


def best_score(scores: np.ndarray) -> float:
    """Score of the best segment; that of the best token where none is positive."""
    total = np.cumsum(scores)
    return float((total - np.minimum.accumulate(total - scores)).max()) if len(scores) else 0.0


def evidence(scores: np.ndarray, model: Model) -> tuple[float, list[tuple[int, int, float]]]:
    """Evidence of the whole text, and every passage beyond what chance gives a text of this length."""
    highest = best_score(scores)
    if highest <= 0:  # no token speaks for toxicity
        return LEAST_EVIDENCE, []
    chance = model.log_k + np.log(len(scores))
    best = model.scale * highest - chance
    if best <= SIGNIFICANT:
        return best, []
    beyond = [(first, last, model.scale * score - chance) for first, last, score in segments(scores)]
    beyond = [passage for passage in beyond if passage[2] > SIGNIFICANT]
    return sum(passage[2] for passage in beyond), beyond


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Model:
    """Learn from the texts of ``docs`` whose ``doc_id`` is labelled 0 or 1 in ``labels.toxic``.

    Labels are sampled before any text is looked up: about ``per_class`` of each class at most,
    so they are sent to the texts and no text is shuffled but theirs. Four fifths of them give
    the log-odds, the rest fit the extreme-value distribution and the probability.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, row = batch.column(1).to_numpy(), 0
            for _, data, offsets in text_slices(batch.column(0)):
                starts, ends, first = find_words(data, offsets, ALPHANUMERIC)
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
                for hashes in token_hashes(data, starts, ends):
                    pairs = np.unique(np.stack([hashes, text.astype(np.uint64)], axis=1), axis=0)
                    of = toxic[row + pairs[:, 1].astype(np.int64)]
                    tokens, which = np.unique(pairs[:, 0], return_inverse=True)
                    yield pa.record_batch({"token": tokens.view(np.int64), "n": np.bincount(which),
                                           "toxic": np.bincount(which, of).astype(np.int64)})
                row += len(offsets) - 1

    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("long").alias("toxic")).distinct()
    chosen = F.broadcast(bounded_sample(known, "toxic", per_class))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    sample = staged(texts.join(chosen, "doc_id").dropDuplicates(["text"]))
    fitting = F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(5)) == 0
    sizes = {r["toxic"]: r["count"] for r in sample.where(~fitting).groupBy("toxic").count().collect()}
    counts = (sample.where(~fitting).select("text", "toxic").mapInArrow(count, "token long, n long, toxic long")
              .groupBy("token").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
              .where(F.col("n") >= LEAST_TEXTS).toPandas())
    toxic, n = counts["toxic"].to_numpy(float), counts["n"].to_numpy(float)
    rate = min(max(sizes.get(1, 0) / max(sum(sizes.values()), 1), 1e-6), 1 - 1e-6)
    odds = (np.log((toxic + PRIOR_TEXTS * rate) / (n - toxic + PRIOR_TEXTS * (1 - rate)))
            - np.log(rate / (1 - rate)) - DRIFT)
    model = Model(np.zeros(SLOTS, np.uint64), np.zeros(SLOTS))
    order = np.argsort(np.abs(odds), kind="stable")  # where two tokens share a slot, the more telling one stays
    hashes = counts["token"].to_numpy(np.int64).view(np.uint64)[order]
    slots = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
    model.keys[slots], model.odds[slots] = hashes, odds[order]

    def best_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(best_score(scores), len(scores)) for scores in scored_texts(batch.column(0), model)]
            best, words = np.array(pairs, float).reshape(-1, 2).T
            yield pa.record_batch({"best": best, "words": words, "toxic": batch.column(1), "weight": batch.column(2)})

    fit = (sample.where(fitting).select("text", "toxic", "weight")
           .mapInArrow(best_segments, "best double, words double, toxic long, weight double").toPandas())
    return calibrated(model, *(fit[c].to_numpy(float) for c in ("best", "words", "toxic", "weight")))


def calibrated(model: Model, best: np.ndarray, words: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> Model:
    """Fit the Gumbel distribution to ordinary texts, then a logistic curve of the evidence."""
    log_words = np.log(np.maximum(words, 1))
    ordinary = toxic == 0
    if ordinary.sum() < 10 or ordinary.all():
        model.slope, model.offset = 0.0, -2.0  # nothing to tell the classes apart
        return model
    for _ in range(50):
        rest = best[ordinary] - log_words[ordinary] / model.scale
        model.scale = float(np.clip(np.pi / np.sqrt(6) / max(rest.std(), 1e-6), 0.05, 20))
    model.log_k = float(model.scale * rest.mean() - np.euler_gamma)
    x = np.stack([np.clip(model.scale * best - log_words - model.log_k, LEAST_EVIDENCE, -LEAST_EVIDENCE), np.ones(len(best))])
    weights = np.zeros(2)
    for _ in range(50):  # Newton steps with a slight pull to zero
        p = 1 / (1 + np.exp(-weights @ x))
        curve = (x * (weight * p * (1 - p))) @ x.T + 0.1 * np.eye(2)
        weights += np.clip(np.linalg.solve(curve, x @ (weight * (toxic - p)) - 0.1 * weights), -1, 1)
    model.slope, model.offset = max(float(weights[0]), 0.0), float(weights[1])
    return model


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score, passages`` for every row: a probability, and the toxic passages in words.

    Whole texts are scored and nothing else is looked at. A null or empty text has no passages
    and a low score; repeated rows get equal scores; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = [evidence(scores, model) for scores in scored_texts(batch.column(1), model)]
            total = np.clip(np.array([x for x, _ in found]), LEAST_EVIDENCE, -LEAST_EVIDENCE)
            passages = [[{"first_word": a, "last_word": b, "evidence": x} for a, b, x in beyond] for _, beyond in found]
            kind = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("evidence", pa.float64())]))
            yield pa.record_batch({"doc_id": batch.column(0), "score": 1 / (1 + np.exp(-model.slope * total - model.offset)),
                                   "passages": pa.array(passages, kind)})

    columns = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = columns.schema["doc_id"].dataType.simpleString()
    return columns.mapInArrow(score, f"doc_id {kind}, score double, {PASSAGES}")
