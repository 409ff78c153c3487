"""Find benchmark passages in documents, reworded ones too, by latent semantic retrieval.

Passages are TF-IDF vectors over the telling words of the benchmark, projected on the leading
directions that a distributed randomised SVD finds. Windows of every document are compared with
the benchmark items by cosine there. Each candidate is then checked word by word: the longest common
subsequence must cover most of the item, and the end of the item, where its answer stands,
must be there too.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.llm.words import ALPHANUMERIC, find_words, hash_words, text_slices
from posada.sources.staging import staged

BUCKETS = 1 << 15
DIRECTIONS = 192
#: Pairs of words that a task holds before it counts them, partitions of documents that one task
#: counts, and parts that the counts are multiplied in.
PAIRS_HELD, PARTITIONS_PER_TASK, PARTS = 1 << 23, 4, 64
#: Windows start at every so many words; the shortest are this many steps long.
STEP = 8
SHORTEST_WINDOW = 5
#: Least cosine of a window, and least length of its projection on an item over the item's own.
LEAST_COSINE, LEAST_PROJECTION = 0.5, 0.6
LEAST_COMMON = 0.7
#: Share of an item's words that counts as its answer, and the least part of it to be found.
ANSWER_SHARE, LEAST_ANSWER = 0.2, 0.5
#: Shorter items are only looked for word for word.
SHORTEST_ITEM = 8
#: Documents aren't dropped for items of fewer words, which ordinary speech holds by chance.
SHORTEST_LEAK = 4
#: Benchmark items searched for at a time; more take another pass over the documents.
ITEMS_PER_PASS = 5_000
#: Words of an item that are compared at a time.
BLOCK = 4_096


@dataclass
class Item:
    item_id: int
    words: np.ndarray

    def common(self, words: list[int]) -> int:
        """Length of the longest common subsequence (bit-parallel recurrence, block by block of the item)."""
        length, carried = 0, [0] * len(words)
        for start in range(0, len(self.words), BLOCK):
            block, masks = self.words[start:start + BLOCK].tolist(), defaultdict(int)
            for place, word in enumerate(block):
                masks[word] |= 1 << place
            rest = every = (1 << len(block)) - 1
            for k, word in enumerate(words):
                hit = rest & masks.get(word, 0)
                total = rest + hit + carried[k]
                carried[k] = total >> len(block)
                rest = (total | (rest - hit)) & every
            length += len(block) - rest.bit_count()
        return length

    def share(self, words: list[int]) -> float:
        """Common subsequence over the item's length; 0 if that can't be enough or the answer isn't there."""
        own, there = self.words.tolist(), set(words)
        answer = set(own[-max(2, round(len(own) * ANSWER_SHARE)):])
        if len(answer & there) < LEAST_ANSWER * len(answer) or sum(word in there for word in own) / len(own) < LEAST_COMMON:
            return 0.0
        return self.common(words) / len(own)


def apart(steps: int) -> int:
    """Steps from one window of this length to the next; long windows start less often."""
    return max(1, steps // 64)


def window_steps(words: int) -> int:
    """Steps of the shortest window that holds so many words wherever they start."""
    steps = SHORTEST_WINDOW
    while steps < -(-words // STEP) + apart(steps):
        steps = 2 * steps - 1
    return steps


@dataclass
class Searcher:
    """Everything a task needs: items, word weights and the projection of weighted words."""

    items: list[Item]
    projection: np.ndarray
    by_window: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    telling: np.ndarray | None = None
    #: Items that are looked for word for word: by number of words, then by the key of all of them.
    short: dict[int, dict[int, list[int]]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        window = np.array([window_steps(len(item.words)) if len(item.words) >= SHORTEST_ITEM else 0 for item in self.items])
        latent = np.array([self.projection[buckets_of(item.words)].sum(axis=0) for item in self.items])
        for steps in np.unique(window[window > 0]).tolist():
            self.by_window[steps] = np.flatnonzero(window == steps), latent[window == steps].T.copy()
        for item in np.flatnonzero(window == 0).tolist():
            words = self.items[item].words
            self.short.setdefault(len(words), {}).setdefault(int(run_keys(words, len(words))[0]), []).append(item)
        self.telling = self.projection.any(axis=1)

    def search(self, texts: pa.Array) -> Iterator[dict[int, tuple[float, int, int]]]:
        """For each text the items found in it, with their common share and the first and last word."""
        for _, data, offsets in text_slices(texts):
            starts, ends, first = find_words(data, offsets, ALPHANUMERIC)
            hashes = hash_words(data, starts, ends)
            found: list[dict[int, tuple[float, int, int]]] = [{} for _ in range(len(offsets) - 1)]
            for text, item, at, length in self.exact(hashes, first):
                found[text][item] = 1.0, int(at - first[text]), int(at - first[text]) + length - 1
            for text, item, at, steps in self.candidates(hashes, first):
                if found[text].get(item, (0.0,))[0] == 1:
                    continue
                low, high = max(first[text], at - STEP), min(first[text + 1], at + (steps + 1) * STEP)
                share = self.items[item].share(hashes[low:high].tolist())
                if share >= LEAST_COMMON and share > found[text].get(item, (0.0,))[0]:
                    found[text][item] = share, int(low - first[text]), int(high - first[text]) - 1
            yield from ({self.items[item].item_id: hit for item, hit in hits.items()} for hits in found)

    def exact(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, first word, words) of the first place in each text that has all words of a short item."""
        for length, items in self.short.items():
            keys = np.array(sorted(items), np.uint64)
            runs = run_keys(hashes, length)
            at = np.flatnonzero(np.isin(runs, keys))
            text = np.searchsorted(first, at, "right") - 1
            at, text = (x[at + length <= first[text + 1]] for x in (at, text))
            key = np.searchsorted(keys, runs[at])
            for row in np.unique(text * len(keys) + key, return_index=True)[1].tolist():
                yield from ((int(text[row]), item, int(at[row]), length) for item in items[int(keys[key[row]])])

    def candidates(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, first word, steps) of every window near an item in the latent space."""
        if not len(hashes):
            return
        blocks = -(-np.diff(first) // STEP)
        last = np.cumsum(blocks)
        text = np.repeat(np.arange(len(blocks)), blocks)
        step = np.arange(last[-1]) - (last - blocks)[text]
        at = first[text] + step * STEP
        buckets = buckets_of(hashes)
        words = np.flatnonzero(self.telling[buckets])
        sums = block_sums(self.projection, buckets[words], np.searchsorted(at, words, "right") - 1, len(at))
        for steps, window in window_sums(sums, last[text] - np.arange(len(at)), sorted(self.by_window)):
            items, latent = self.by_window[steps]
            own, lengths = np.linalg.norm(latent, axis=0), np.sqrt(np.einsum("ij,ij->i", window, window))
            rows = np.flatnonzero((lengths >= LEAST_PROJECTION * own.min()) & (step % apart(steps) == 0))
            products = window[rows] @ latent
            row, column = np.divmod(np.flatnonzero(products >= LEAST_PROJECTION * own**2), len(own))
            near = products[row, column] >= LEAST_COSINE * own[column] * lengths[rows[row]]
            for row, column in zip(rows[row[near]].tolist(), column[near].tolist()):
                yield int(text[row]), int(items[column]), int(at[row]), steps


def block_sums(vectors: np.ndarray, words: np.ndarray, block: np.ndarray, blocks: int) -> np.ndarray:
    """Sum of the vectors of each block's words; ``block`` rises."""
    sums = np.zeros((blocks, vectors.shape[1]), np.float32)
    at = np.flatnonzero(np.diff(block, prepend=-1))
    left = np.diff(at, append=len(block))
    while len(at):  # the first word of every block, then the second
        sums[block[at]] += vectors[words[at]]
        at, left = at[left > 1] + 1, left[left > 1] - 1
    return sums


def window_sums(sums: np.ndarray, left: np.ndarray, lengths: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each of the rising ``lengths``, the sums of so many blocks from every block on.

    A window ends with its text, which has ``left`` blocks from each block on.
    """
    def longer(window: np.ndarray, more: np.ndarray, by: int) -> np.ndarray:
        """``window`` and what ``more`` has ``by`` blocks further on."""
        out = window.copy()
        out[:-by] += more[by:]
        ends = np.flatnonzero(left <= by)
        out[ends] = window[ends]
        return out

    power, doubled = 1, sums
    for length in lengths:
        while 2 * power <= length:
            power, doubled = 2 * power, longer(doubled, doubled, power)
        rest, window = length - power, doubled
        if rest:
            _, end = next(window_sums(sums, left, [rest]))
            window = longer(window, end, power)
        yield length, window


def run_keys(hashes: np.ndarray, length: int) -> np.ndarray:
    """One number for every ``length`` words in a row."""
    keys = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for k in range(length):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + len(keys)]
    return keys


def buckets_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)


def word_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of every bucket of words, over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, documents = np.zeros(BUCKETS + 1, np.int64), 0
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                starts, ends, first = find_words(data, offsets, ALPHANUMERIC)
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
                pairs = np.sort(text * BUCKETS + buckets_of(hash_words(data, starts, ends)))
                totals[:BUCKETS] += np.bincount(pairs[np.diff(pairs, prepend=-1) > 0] % BUCKETS, minlength=BUCKETS)
                documents += len(offsets) - 1
        totals[BUCKETS] = documents
        seen = np.flatnonzero(totals)
        yield pa.record_batch({"bucket": seen, "n": totals[seen]})

    counts = docs.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(BUCKETS + 1)
    frequency[counts["bucket"]] = counts["n"]
    return np.log((frequency[BUCKETS] + 1) / (frequency[:BUCKETS] + 1)).astype(np.float32) + 0.01


def telling_words(items: list[Item], weights: np.ndarray) -> np.ndarray:
    """``weights`` of the rarer half of every item's words; 0 for all others."""
    kept = np.zeros_like(weights)
    for item in items:
        words = np.unique(buckets_of(item.words))
        rare = words[np.argsort(-weights[words], kind="stable")[:-(-len(words) // 2)]]
        kept[rare] = weights[rare]
    return kept


def pairs_in_passages(codes: np.ndarray, first: np.ndarray) -> Iterator[np.ndarray]:
    """``code * BUCKETS + other code``, the smaller one first, for words in the same passage.

    Every two words give one number, two if they are equal, and every word one with itself: so often does
    the pair count in the product of the passages' word counts. Words with code -1 are left out; texts
    begin at the words ``first``, and their passages follow each other without overlap.
    """
    words = np.flatnonzero(codes >= 0)
    text = np.searchsorted(first, words, "right") - 1
    passage = text * len(codes) + (words - first[text]) // (SHORTEST_WINDOW * STEP)
    codes = codes[words].astype(np.int64)
    yield codes * (BUCKETS + 1)
    at, by = np.arange(len(words)), 1
    while len(at := at[:np.searchsorted(at, len(words) - by)]):
        at = at[passage[at] == passage[at + by]]
        one, other = codes[at], codes[at + by]
        yield np.minimum(one, other) * BUCKETS + np.maximum(one, other)
        yield one[one == other] * (BUCKETS + 1)
        by += 1


def words_together(docs: DataFrame, used: np.ndarray) -> DataFrame:
    """``one, other, n``: how often two of the ``used`` buckets stand in a passage, over all documents.

    Buckets are told by their place in ``used``; each pair comes once, the smaller place first.
    """
    code = np.full(BUCKETS, -1, np.int32)
    code[used] = np.arange(len(used))

    def counted(pairs: list[np.ndarray]) -> pa.RecordBatch:
        pair, n = np.unique(np.concatenate([np.empty(0, np.int64), *pairs]), return_counts=True)
        return pa.record_batch({"one": (pair // BUCKETS).astype(np.int32), "other": (pair % BUCKETS).astype(np.int32), "n": n.astype(np.int64)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                starts, ends, first = find_words(data, offsets, ALPHANUMERIC)
                for pairs in pairs_in_passages(code[buckets_of(hash_words(data, starts, ends))], first):
                    held.append(pairs)
                    size += len(pairs)
                    if size >= PAIRS_HELD:
                        yield counted(held)
                        held, size = [], 0
        yield counted(held)

    texts = docs.select(F.col("text").cast("string"))
    tasks = -(-texts.rdd.getNumPartitions() // PARTITIONS_PER_TASK)
    return texts.coalesce(max(1, tasks)).mapInArrow(count, "one int, other int, n long").groupBy("one", "other").agg(F.sum("n").alias("n"))


def latent_directions(docs: DataFrame, weights: np.ndarray, items: list[Item], rounds: int = 2) -> np.ndarray:
    """Leading right singular vectors (BUCKETS x DIRECTIONS) of the passages' TF-IDF matrix.

    The rows are the passages of all documents and of the benchmark items. One pass over the documents counts which
    words stand together, which gives the transposed matrix times the matrix. Each round multiplies that into a thin
    random basis, part by part, and makes the result orthogonal.
    """
    used = np.flatnonzero(weights)
    basis = np.zeros((BUCKETS, DIRECTIONS), np.float32)
    basis[used] = np.random.default_rng(11).standard_normal((len(used), DIRECTIONS))
    if len(used) <= DIRECTIONS:
        basis[used] = np.eye(len(used), DIRECTIONS)
        return basis
    pairs = staged(words_together(docs, used))
    mirrored = pairs.where("one <> other").select(F.col("other").alias("one"), F.col("one").alias("other"), "n")
    parts = pairs.union(mirrored).withColumn("part", F.col("one") % PARTS)

    def add_passages(item: Item, out: np.ndarray) -> None:
        """Add the part of an item's passages to (transposed matrix x matrix x basis)."""
        buckets = buckets_of(item.words)
        words = np.flatnonzero(weights[buckets])
        buckets, passage = buckets[words], words // (SHORTEST_WINDOW * STEP)
        rows = block_sums(basis * weights[:, None], buckets, passage, len(item.words) // (SHORTEST_WINDOW * STEP) + 1)
        np.add.at(out, buckets, rows[passage] * weights[buckets][:, None])

    for _ in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(basis[used] * weights[used][:, None])

        def multiply(part: pa.Table) -> pa.Table:
            one, other, n = (part[name].to_numpy() for name in ("one", "other", "n"))
            counts = np.zeros((-(-len(used) // PARTS), len(used)), np.float32)
            counts[one // PARTS, other] = n
            return pa.table({"part": part["part"][:1], "rows": pa.array([(counts @ shared.value).tobytes()], pa.binary())})

        total = np.zeros((BUCKETS, DIRECTIONS), np.float32)
        for row in parts.groupBy("part").applyInArrow(multiply, "part int, rows binary").collect():
            own = used[row["part"]::PARTS]
            total[own] = np.frombuffer(row["rows"], np.float32).reshape(-1, DIRECTIONS)[:len(own)] * weights[own][:, None]
        for item in items:
            add_passages(item, total)
        basis[used] = np.linalg.qr(total[used])[0]
    return basis


def searchers(docs: DataFrame, benchmark: DataFrame, shortest: int = 1) -> Iterator[Searcher]:
    """One searcher for every ITEMS_PER_PASS items of ``benchmark`` (item_id, text) with ``shortest`` words or more."""
    def items() -> Iterator[Item]:
        for row in benchmark.select("item_id", F.col("text").cast("string").alias("text")).where("text is not null").toLocalIterator():
            for _, data, offsets in text_slices(pa.array([row["text"]])):
                words = hash_words(data, *find_words(data, offsets, ALPHANUMERIC)[:2])
                if len(words) >= shortest:
                    yield Item(row["item_id"], words)

    weights = None
    rest = items()
    while held := list(islice(rest, ITEMS_PER_PASS)):
        long = [item for item in held if len(item.words) >= SHORTEST_ITEM]
        if not long:
            yield Searcher(held, np.zeros((BUCKETS, DIRECTIONS), np.float32))
            continue
        weights = word_weights(docs) if weights is None else weights
        telling = telling_words(long, weights)
        yield Searcher(held, latent_directions(docs, telling, long) * telling[:, None])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, common_share, first_word, last_word`` for every item found in a document.

    The share is that of the item's words in a common subsequence, the words are those of the
    window it was found in, counted from 0. Whole texts are searched. Null and empty texts hold
    nothing; repeated rows give repeated results; items of fewer than eight words are found word for
    word, items without words never; other columns are ignored.
    """
    columns = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = columns.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id long, common_share double, first_word long, last_word long"
    found = docs.sparkSession.createDataFrame([], schema)
    for searcher in searchers(docs, benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(searcher)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [(row, item, *hit) for row, items in enumerate(shared.value.search(batch.column(1))) for item, hit in items.items()]
                row, item, share, low, high = zip(*hits) if hits else [()] * 5
                yield pa.record_batch({
                    "doc_id": batch.column(0).take(pa.array(row, pa.int64())), "item_id": pa.array(item, pa.int64()),
                    "common_share": pa.array(share, pa.float64()), "first_word": pa.array(low, pa.int64()), "last_word": pa.array(high, pa.int64())})

        found = found.unionByName(columns.mapInArrow(search, schema))
    return found


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows in which an item of ``benchmark`` is found (see ``find_leaks``).

    Items of one to three words don't count: ordinary speech holds them by chance.
    """
    kept = docs
    at = docs.columns.index("text")
    for searcher in searchers(docs, benchmark, SHORTEST_LEAK):
        shared = docs.sparkSession.sparkContext.broadcast(searcher)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not items for items in shared.value.search(batch.column(at))], pa.bool_()))

        kept = kept.mapInArrow(keep, docs.schema)
    return kept
