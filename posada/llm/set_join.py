"""Jaccard self-join of the documents' word n-gram sets.

Candidates come from an index of bands of minimum hashes: two sets of the least similarity miss
each other in all bands with a chance under 10^-7, and texts that only share a passage hardly
ever meet. Candidates that hang together are then compared by exact intersection size. There,
the answers of a set are derived from those of the set before it, touching only the n-grams in
which the two differ, and sets that can only be reached through known links are skipped.

Sets and n-grams are known by 64-bit hashes; two different ones are mixed up with a chance of
2^-64 a pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posada.llm.words import NOT_SPACE, find_words, hash_words, mixed, powers, text_slices
from posada.operators.graph import connected_components
from posada.sources.staging import staged

#: Sets compared in one task at a time; larger groups are cut into parts and every two parts meet.
GROUP_SETS = 512
#: Minimum hashes in a band, and the greatest chance that two sets of the least similarity share no band.
ROWS, MISSED = 5, 1e-7
#: Bits of the filter that tells which texts are read again (16 MB).
FILTER_BITS = 1 << 27
_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's ``words``-word n-grams; of all its words if there are fewer."""
    for _, data, offsets in text_slices(texts):
        starts, ends, first = find_words(data, offsets, NOT_SPACE)
        hashes = hash_words(data, starts, ends)
        rolled = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
        for k in range(words):
            rolled = rolled * _STEP + hashes[k:len(rolled) + k]
        rolled = mixed(rolled)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= words:
                yield np.unique(rolled[a:b - words + 1])
            elif b > a:
                yield mixed((hashes[a:b] * powers(b - a)).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a))
            else:
                yield np.empty(0, np.uint64)


class BandIndex:
    """Signatures of sets: one hash for every band of ROWS minimum hashes."""

    def __init__(self, percent: int):
        self.bands = math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** ROWS))
        draw = np.random.default_rng(17)
        self.flips = draw.integers(0, 2**32, self.bands * ROWS, dtype=np.uint32)
        self.factors = draw.integers(0, 2**32, self.bands * ROWS, dtype=np.uint32) | np.uint32(1)

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        if not len(shingles):
            return np.empty(0, np.uint64)
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.flips), 2**32 - 1, np.uint32)
        for part in np.split(short, range(1000, len(short), 1000)):  # bounded memory for long texts
            np.minimum(least, ((part[:, None] ^ self.flips) * self.factors).min(axis=0), out=least)
        rows = least.reshape(self.bands, ROWS).astype(np.uint64)
        return mixed((rows * powers(ROWS + 1)[1:]).sum(axis=1, dtype=np.uint64) + np.arange(self.bands, dtype=np.uint64))


def similar_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect exactly the sets of each component of similar sets, one fewer than sets in it.

    The shared n-grams of one set with all others are counted from posting lists. For the next
    set only the lists of n-grams that one of the two lacks are added or taken off.
    """
    sizes = np.fromiter(map(len, sets), np.int64)
    order = np.argsort(sizes, kind="stable")
    sets, sizes = [sets[i] for i in order], sizes[order]
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, which = np.unique(np.concatenate(sets), return_inverse=True)
    by_shingle = np.argsort(which, kind="stable")
    postings, ends = owner[by_shingle], np.cumsum(np.bincount(which))
    members = np.split(which, np.cumsum(sizes)[:-1])

    def count(shingles: np.ndarray) -> np.ndarray:
        lists = [postings[ends[s - 1] if s else 0:ends[s]] for s in shingles.tolist()]
        return np.bincount(np.concatenate(lists), minlength=len(sets)) if lists else np.zeros(len(sets), np.int64)

    component, links, before, shared = np.arange(len(sets)), [], None, None
    for x, own in enumerate(members):
        reach = int(np.searchsorted(sizes, sizes[x] * 100 // percent, "right"))
        if (component[x:reach] == component[x]).all():
            continue
        new = own if before is None else np.setdiff1d(own, before, assume_unique=True)
        if before is None or 2 * len(new) > len(own):
            shared = count(own)
        else:
            shared = shared + count(new) - count(np.setdiff1d(before, own, assume_unique=True))
        before = own
        union = sizes[x] + sizes[x + 1:reach] - shared[x + 1:reach]
        for y in (np.flatnonzero(100 * shared[x + 1:reach] >= percent * union) + x + 1).tolist():
            if component[y] != component[x]:
                links.append((int(order[x]), int(order[y])))
                component[component == component[y]] = component[x]
    return links


def candidate_groups(rows: DataFrame) -> DataFrame:
    """``vertex, component``: sets that hang together by common signatures (see connected_components)."""
    signed = rows.select("set", F.explode("signatures").alias("signature"))
    lowest = F.first("set").over(Window.partitionBy("signature").orderBy("set"))
    pairs = signed.withColumn("lowest", lowest).where(F.col("set") != F.col("lowest"))
    return connected_components(pairs.select("set", "lowest").distinct(), "set", "lowest")


def link_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id``.

    A document's set holds its distinct n-grams of ``words`` words, with A-Z in lower case and
    words parted by ASCII white space. Documents whose sets share at least ``percent`` per cent of their
    union are linked; ``component_id`` is the smallest ``doc_id`` that links lead to. Texts without
    words, null or empty, are linked with nothing and name themselves. Null ids count only where a
    component has no other. Equal rows share a component; other columns are ignored.
    """
    index = BandIndex(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signed = set()
        for batch in batches:
            sizes, numbers, signatures = [], [], []
            for shingles in shingle_sets(batch.column(2), words):
                number = int(mixed(mixed(shingles).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(shingles))).view(np.int64)[0])
                sizes.append(len(shingles))
                numbers.append(number if len(shingles) else None)
                # Copies within a task sign once.
                signatures.append([] if number in signed else index.signatures(shingles).view(np.int64))
                signed.add(number)
            yield pa.record_batch({"doc_id": batch.column(0), "text_hash": batch.column(1), "n_shingles": pa.array(sizes, pa.int64()),
                                   "set": pa.array(numbers, pa.int64()), "signatures": pa.array(signatures, pa.list_(pa.int64()))})

    text = F.col("text").cast("string")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    rows = staged(texts.mapInArrow(describe, "doc_id long, text_hash long, n_shingles long, set long, signatures array<long>"))
    groups = staged(candidate_groups(rows))

    groups = groups.unionByName(groups.select(F.col("component").alias("vertex"), "component").distinct())
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first")
    sets = staged(rows.where("n_shingles > 0").groupBy("set").agg(first))
    parts = groups.groupBy("component").agg(F.ceil(F.count("*") / GROUP_SETS).cast("int").alias("parts"))
    members = staged(sets.join(groups, sets["set"] == groups["vertex"]).join(parts, "component")
                     .select("set", "component", "parts", "first.doc_id", "first.text_hash"))
    links = compare(texts, members, words, percent)

    found = connected_components(links, "a", "b").withColumnRenamed("vertex", "set")
    labelled = sets.join(found, "set", "left").select("set", F.coalesce("component", "set").alias("component"), "first.doc_id")
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = staged(labelled.join(smallest, "component").select("set", "component_id"))
    return (rows.join(labels, "set", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def having_text_of(texts: DataFrame, members: DataFrame) -> DataFrame:
    """``texts`` whose ``text_hash`` occurs in ``members``, and a few others, found without moving any text.

    The hashes are bits of a map of fixed size, which is the only thing sent to every task.
    """
    def place(rows: DataFrame) -> DataFrame:
        bit = F.pmod("text_hash", F.lit(FILTER_BITS)) + 1
        return rows.withColumns({"bucket": F.bitmap_bucket_number(bit), "bit": F.bitmap_bit_position(bit)})

    bits = place(members).groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))
    octet = F.conv(F.hex(F.substring("bits", (F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (place(texts).join(F.broadcast(bits), "bucket")
            .where(F.getbit(octet, (F.col("bit") % 8).cast("int")) == 1).select(*texts.columns))


def compare(texts: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` between the sets of ``members``, each read again from one text that has it."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = [s.tobytes() for s in shingle_sets(batch.column(3), words)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(shingles, pa.binary())],
                                             ["set", "component", "parts", "shingles"])

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("set").sort_values("set")
        numbers = group["set"].tolist()
        found = similar_sets([np.frombuffer(s, np.uint64) for s in group["shingles"]], percent)
        return pd.DataFrame([(numbers[x], numbers[y]) for x, y in found], columns=["a", "b"], dtype="int64")

    same = texts["doc_id"].eqNullSafe(members["doc_id"]) & (texts["text_hash"] == members["text_hash"])
    sets = (having_text_of(texts, members).join(members.hint("merge"), same).select("set", "component", "parts", "text")
            .mapInArrow(read, "set long, component long, parts int, shingles binary"))
    part = F.pmod(F.xxhash64("set"), F.col("parts")).cast("int")
    # A set of part p meets part q in the cell of both; a group of one part is one cell.
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda q: (q != F.col("part")) | (F.col("parts") == 1))
    cells = (sets.withColumn("part", part).withColumn("other", F.explode(others))
             .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}))
    return cells.groupBy("component", "low", "high").applyInPandas(
        lambda group: link(group[["set", "shingles"]]), "a long, b long")
