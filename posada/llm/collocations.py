"""Collocations: phrases whose words stand together more often than chance, per language.

Nearly all phrases of a corpus are rare, so they are sorted out before anything is counted in
full. The first pass keeps Misra-Gries summaries: phrases are dealt by hash to partitions, and
each partition keeps a number of counters greater than the phrases it received over the least
count asked for. Summaries made by different tasks are merged, and every phrase that is frequent
enough is still there at the end. The second pass counts the survivors exactly, as text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from posada.llm.words import find_words, hash_words, mixed, text_slices
from posada.sources.staging import staged

UNKNOWN_LANGUAGE = "und"
WORD = r"[^\x20\x09.,;:!?\x0A-\x0D]+"
_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_IN_WORD = ~(_BREAK | np.isin(np.arange(256), list(b" \t")))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0xD6E8FEB86659FD93)
_LOW_HALF = np.uint64(2**32 - 1)

#: Phrases that one hash partition receives, about; its summary holds SLACK times as many counters as it must.
PHRASES_PER_PARTITION = 4_000_000
SLACK = 4
#: Phrases that a task gathers before it adds up equal ones.
HELD_PHRASES = 2_500_000
#: Most bits of the filter that carries the survivors to the second pass (32 MB).
FILTER_BITS = 1 << 28


def phrases(data: np.ndarray, offsets: np.ndarray, languages: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For 1 to ``longest`` words: hash, first byte, end and row of every run of words that no break parts.

    ``languages`` holds a hash for each row, which becomes part of those of its phrases.
    """
    starts, ends, first = find_words(data, offsets, _IN_WORD)
    hashes = hash_words(data, starts, ends)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    piece = np.cumsum(_BREAK[data])[starts] + row  # both never fall, so equal sums mean the same piece
    rolled = languages[row].view(np.uint64)
    for size in range(1, longest + 1):
        rolled = rolled[:max(len(starts) - size + 1, 0)] * _STEP + hashes[size - 1:]
        whole = np.flatnonzero(piece[:len(rolled)] == piece[size - 1:])
        yield mixed(rolled[whole] + np.uint64(size)), starts[whole], ends[whole + size - 1], row[whole]


@dataclass
class Summary:
    """Misra-Gries counters of 32-bit fingerprints; true counts are at most ``missed`` higher."""

    capacity: int
    keys: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint32))
    counts: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    missed: int = 0
    waiting: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merge another summary in; small ones wait until there is enough to merge."""
        self.waiting.append((keys, counts))
        if sum(len(k) for k, _ in self.waiting) > self.capacity:
            self.settle()

    def settle(self) -> None:
        keys = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(n for _, n in self.waiting)])
        order = np.argsort(keys, kind="stable")
        keys, counts, self.waiting = keys[order], counts[order], []
        starts = np.flatnonzero(np.diff(keys.astype(np.int64), prepend=-1))
        self.keys, self.counts = keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts
        if len(self.keys) > self.capacity:
            least = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            self.missed += least
            kept = self.counts > least
            self.keys, self.counts = self.keys[kept], self.counts[kept] - least

    def survivors(self, threshold: int) -> np.ndarray:
        """Fingerprints of everything that may have occurred ``threshold`` times."""
        self.settle()
        return self.keys[self.counts + self.missed >= threshold]


@dataclass
class Survivors:
    """Bit filter over phrase hashes: every frequent phrase passes, and few others do."""

    partitions: int
    width: int  # bits of each partition
    bits: np.ndarray

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        partition, fingerprint = dealt(hashes, self.partitions)
        place = partition * self.width + place_of(fingerprint, self.width)
        return self.bits[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1


def dealt(hashes: np.ndarray, partitions: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash partition and 32-bit fingerprint of each phrase."""
    return ((hashes >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(32)).astype(np.int64), (hashes & _LOW_HALF).astype(np.uint32)


def place_of(fingerprints: np.ndarray, width: int) -> np.ndarray:
    return (fingerprints.astype(np.uint64) * np.uint64(width) >> np.uint64(32)).astype(np.int64)


def may_be_frequent(rows: DataFrame, occurrences: int, longest: int, threshold: int) -> Survivors:
    """First pass over ``lang, lang_hash, text``: what may occur ``threshold`` times among so many phrases."""
    partitions = 1 + occurrences // PHRASES_PER_PARTITION
    width = max(8, min(FILTER_BITS, occurrences) // partitions // 8 * 8)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summed(held: list[np.ndarray]) -> pa.RecordBatch:
            keys = np.concatenate(held)
            held.clear()
            keys.sort()
            starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
            keys, counts = keys[starts], np.diff(starts, append=len(keys))
            cuts = np.searchsorted(keys, np.arange(partitions + 1, dtype=np.uint64) << np.uint64(32)).tolist()
            low, counts = (keys & _LOW_HALF).astype(np.uint32), counts.astype(np.uint32)
            once = counts == 1  # nearly all: their counts need no room
            parts = [(p, low[a:b], once[a:b], counts[a:b]) for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            return pa.record_batch({"partition": pa.array([p for p, *_ in parts], pa.int64()),
                                    "once": pa.array([k[o].tobytes() for _, k, o, _ in parts], pa.binary()),
                                    "often": pa.array([k[~o].tobytes() for _, k, o, _ in parts], pa.binary()),
                                    "counts": pa.array([n[~o].tobytes() for _, _, o, n in parts], pa.binary())})

        held, size = [], 0
        for batch in batches:
            languages = batch.column(1).to_numpy()
            for row, data, offsets in text_slices(batch.column(2)):
                for hashes, *_ in phrases(data, offsets, languages[row:], longest):
                    partition, fingerprint = dealt(hashes, partitions)
                    held.append(partition.astype(np.uint64) << np.uint64(32) | fingerprint)
                    size += len(hashes)
                if size >= HELD_PHRASES:
                    yield summed(held)
                    size = 0
        if size:
            yield summed(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def filtered(partition: int, summary: Summary) -> pa.RecordBatch:
            bits = np.zeros(width, bool)
            bits[place_of(summary.survivors(threshold), width)] = True
            return pa.record_batch({"partition": [partition], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

        current, summary = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["partition"] != current:
                    if summary is not None:
                        yield filtered(current, summary)
                    # Hashing deals phrases evenly, a frequent one apart: that is one counter.
                    current, summary = row["partition"], Summary(SLACK * (1 + occurrences // (partitions * threshold)))
                once = np.frombuffer(row["once"], np.uint32)
                summary.add(once, np.ones(len(once), np.int64))
                summary.add(np.frombuffer(row["often"], np.uint32), np.frombuffer(row["counts"], np.uint32).astype(np.int64))
        if summary is not None:
            yield filtered(current, summary)

    summaries = rows.mapInArrow(summarise, "partition long, once binary, often binary, counts binary")
    merged = summaries.repartition("partition").sortWithinPartitions("partition").mapInArrow(merge, "partition long, bits binary")
    bits = np.zeros(partitions * width // 8, np.uint8)
    for row in merged.toLocalIterator():
        start = row["partition"] * width // 8
        bits[start:start + width // 8] = np.frombuffer(row["bits"], np.uint8)
    return Survivors(partitions, width, bits)


def exact_counts(rows: DataFrame, survivors: Survivors, longest: int, threshold: int) -> DataFrame:
    """Second pass: ``lang, size, phrase, n`` of every phrase that occurs ``threshold`` times or more."""
    shared = rows.sparkSession.sparkContext.broadcast(survivors)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, languages = np.array(batch.column(0).to_pylist(), object), batch.column(1).to_numpy()
            for row, data, offsets in text_slices(batch.column(2)):
                raw = _LOWER[data].tobytes()
                for size, (hashes, starts, ends, own) in enumerate(phrases(data, offsets, languages[row:], longest), 1):
                    kept = np.flatnonzero(shared.value.passes(hashes))
                    _, first, counts = np.unique(hashes[kept], return_index=True, return_counts=True)
                    at = kept[first]
                    texts = [b" ".join(raw[a:b].split()) for a, b in zip(starts[at].tolist(), ends[at].tolist())]
                    yield pa.record_batch({"lang": pa.array(names[row + own[at]], pa.string()), "size": np.full(len(at), size, np.int32),
                                           "phrase": pa.array(texts, pa.binary()).cast(pa.string()), "n": counts.astype(np.int64)})

    found = rows.mapInArrow(count, "lang string, size int, phrase string, n long")
    return found.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= threshold)


def part(first: Column | int, size: Column | int) -> Column:
    """``size`` words of the column ``words`` from number ``first`` (1 is the first), with spaces between."""
    return F.array_join(F.slice("words", first, size), " ")


def without_covered(candidates: DataFrame, percent: int) -> DataFrame:
    """``candidates`` less those inside a longer one that is at least ``percent`` per cent as frequent."""
    shorter = F.sequence(F.lit(2), F.col("size") - 1)
    inner = (candidates.where("size > 2").select("lang", "n", "size", "words", F.explode(shorter).alias("inner"))
             .select("lang", "n", F.explode(F.transform(F.sequence(F.lit(1), F.col("size") - F.col("inner") + 1),
                                                        lambda at: part(at, F.col("inner")))).alias("phrase")))
    cover = inner.groupBy("lang", "phrase").agg(F.max("n").alias("cover"))
    return (candidates.join(cover, ["lang", "phrase"], "left")
            .where(F.col("cover").isNull() | (100 * F.col("cover") < percent * F.col("n"))).drop("cover"))


def scored(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` by the cut at which a phrase holds together least.

    A cut's score is 1,000,000 a^2 / (l r), rounded down, where a phrase occurs a times and its two
    parts l and r times. Of equal scores the shortest first part counts.
    """
    def times(side: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(f"{side}_part"), F.col("n").alias(side))

    cuts = (candidates.select("lang", "phrase", "size", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("l_part"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("r_part"))
            .join(times("l"), ["lang", "l_part"]).join(times("r"), ["lang", "r_part"]))
    wide = {name: F.col(name).cast("decimal(18,0)") for name in "alr"}  # products of three stay below 38 digits
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (wide["a"] * wide["a"]), wide["l"] * wide["r"])
    least = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a").agg(least).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def best_of_each(rows: DataFrame, top: int) -> DataFrame:
    """The first ``top`` rows of every language with their ``rank``; each part of a large one is cut down before they meet."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    split = F.pmod(F.xxhash64("phrase"), F.lit(64))
    few = rows.withColumn("_split", split).withColumn("_rank", F.row_number().over(Window.partitionBy("lang", "_split").orderBy(*order)))
    ranked = few.where(F.col("_rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).drop("_split", "_rank")


def mine_collocations(docs: DataFrame, longest: int = 3, threshold: int = 10, covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of 2 to ``longest`` words of every language.

    Words are runs of other bytes than blanks, with A-Z in lower case; phrases don't go on past
    punctuation or line ends. Only phrases that occur ``threshold`` times take part, and none that a
    longer such phrase covers (see ``without_covered``). ``a, l, r, score`` are those of ``scored``; ``n``
    counts all words of the language. Equal scores are ordered by ``a``, then by the phrase's bytes.

    A null language is ``und``, a null text has no words, repeated rows count again and other
    columns are ignored. An empty table gives no rows.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang")
    rows = docs.select(lang, F.col("text").cast("string").alias("text")).where("text is not null")
    words = staged(rows.groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit(WORD))).alias("n")))
    occurrences = longest * (words.agg(F.sum("n")).first()[0] or 0)
    hashed = rows.select("lang", F.xxhash64("lang").alias("lang_hash"), "text")
    counts = staged(exact_counts(hashed, may_be_frequent(hashed, occurrences, longest, threshold), longest, threshold))
    candidates = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    best = best_of_each(scored(without_covered(candidates, covered_percent), counts), top)
    return best.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
