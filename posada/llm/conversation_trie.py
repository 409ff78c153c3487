"""Prefix trie of conversations: which openings many of them share, and what caching those would save.

Every task keeps its conversations in a z-fast trie: chains of turns without a branch are one
compacted node, and a hash table finds a node by its prefix at one depth, the two-fattest number
on its edge. A conversation thus finds where it leaves the trie in a number of look-ups that is
the logarithm of its length. At the end of a batch of conversations the edges are expanded to
one row per depth, already summed over the task, and Spark adds up equal prefixes from all tasks.

Prefixes are known by 128-bit hashes. Only these and word counts are shuffled, never texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.llm.words import mixed, powers
from posada.sources.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
#: A task's trie is emptied into rows when it holds about so many turns.
HELD_TURNS = 400_000
#: Bytes of a prefix hash.
WIDTH = 16


@dataclass(slots=True, eq=False)
class Node:
    """A compacted node: the turns after ``parent.depth`` up to ``depth`` of the conversation ``path``."""

    path: bytes
    words: np.ndarray
    depth: int
    parent: Node | None
    smallest: int | None = None
    ended: int = 0
    sums: tuple[int, ...] = ()

    def key(self, depth: int) -> bytes:
        return self.path[WIDTH * depth:WIDTH * (depth + 1)]


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that the greatest power of two divides."""
    return high & -(1 << (low ^ high).bit_length() - 1)


class PrefixTrie:
    """Z-fast trie over hashed prefixes that sums ``values`` numbers of the conversations below each node."""

    def __init__(self, values: int):
        self.root = Node(b"\0" * WIDTH, np.zeros(1, np.int64), 0, None, sums=(0,) * values)
        self.nodes = [self.root]
        self._by_handle: dict[bytes, Node] = {}
        self._by_first_turn: dict[bytes, Node] = {}
        self.turns = 0

    def _place(self, node: Node) -> None:
        """Enter a node under its handle and under the first turn of its edge."""
        self._by_handle[node.key(two_fattest(node.parent.depth, node.depth))] = node
        self._by_first_turn[node.key(node.parent.depth + 1)] = node

    def _add(self, path: bytes, words: np.ndarray, depth: int, parent: Node) -> Node:
        node = Node(path, words, depth, parent, sums=(0,) * len(self.root.sums))
        self.nodes.append(node)
        self._place(node)
        return node

    def exit_of(self, path: bytes) -> tuple[Node, Node | None]:
        """The deepest node that ``path`` passes through whole, and the node on whose edge it then ends or leaves."""
        node, low, high = self.root, 0, len(path) // WIDTH - 1
        last = high
        while low < high:
            middle = two_fattest(low, high)
            found = self._by_handle.get(path[WIDTH * middle:WIDTH * (middle + 1)])
            if found is None:
                high = middle - 1
            elif found.depth <= last and found.key(found.depth) == path[WIDTH * found.depth:WIDTH * (found.depth + 1)]:
                node, low = found, found.depth
            else:
                return node, found
        return node, self._by_first_turn.get(path[WIDTH * (node.depth + 1):WIDTH * (node.depth + 2)])

    def insert(self, path: bytes, words: np.ndarray, conv_id: int, values: tuple[int, ...]) -> None:
        """Add a conversation: the hashes of its prefixes from none to all turns, and the words of each turn."""
        last = len(path) // WIDTH - 1
        node, edge = self.exit_of(path)
        if node.depth < last and edge is not None:
            low, high = node.depth + 1, min(last, edge.depth)
            while low < high:  # how far the edge is shared
                middle = (low + high + 1) // 2
                same = edge.key(middle) == path[WIDTH * middle:WIDTH * (middle + 1)]
                low, high = (middle, high) if same else (low, middle - 1)
            del self._by_handle[edge.key(two_fattest(node.depth, edge.depth))]
            node = self._add(edge.path, edge.words, low, node)
            edge.parent = node
            self._place(edge)
        if node.depth < last:
            node = self._add(path, words, last, node)
        node.ended += 1
        node.smallest = conv_id if node.smallest is None else min(node.smallest, conv_id)
        node.sums = tuple(a + b for a, b in zip(node.sums, values))
        self.turns += last + 1

    def expand(self) -> dict[str, np.ndarray | list]:
        """One row per prefix: every node's edge cut into its depths, with sums over all that lies below."""
        for node in sorted(self.nodes[1:], key=lambda node: -node.depth):
            above = node.parent
            above.smallest = node.smallest if above.smallest is None else min(above.smallest, node.smallest)
            above.sums = tuple(a + b for a, b in zip(above.sums, node.sums))
        starts = [0 if node.parent is None else node.parent.depth + 1 for node in self.nodes]
        sizes = np.array([node.depth + 1 - start for node, start in zip(self.nodes, starts)])
        ends = np.cumsum(sizes)
        ended = np.zeros(ends[-1], np.int64)
        ended[ends - 1] = [node.ended for node in self.nodes]
        before = [np.cumsum(node.words)[start:node.depth + 1] for node, start in zip(self.nodes, starts)]
        spans = [(node, range(start, node.depth + 1)) for node, start in zip(self.nodes, starts)]
        return {"prefix": [node.key(depth) for node, depths in spans for depth in depths],
                "parent": [node.key(depth - 1) if depth else None for node, depths in spans for depth in depths],
                "depth": np.concatenate([np.arange(depths.start, depths.stop) for _, depths in spans]),
                "words": np.concatenate([node.words[depths.start:depths.stop] for node, depths in spans]),
                "read": np.concatenate(before), "ended": ended,
                "conv_id": np.repeat([node.smallest for node in self.nodes], sizes),
                **{f"sum{k}": np.repeat([node.sums[k] for node in self.nodes], sizes) for k in range(len(self.root.sums))}}


def hashed_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, path, words, total``: prefix hashes of every conversation, the words of its turns and their sum."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    turn = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
                    F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:  # a null is not collected
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))

    def hash_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column(1)).to_numpy()
            flat = batch.column(1).flatten()
            ends = np.cumsum(lengths)
            place = np.arange(len(flat)) - np.repeat(ends - lengths, lengths)
            words, weight = flat.field("words").to_numpy(), powers(int(lengths.max(initial=0)) + 1)[place + 1]
            hashes = np.zeros((len(flat) + len(lengths), 2), np.uint64)
            slots = np.arange(len(flat)) + np.repeat(np.arange(len(lengths)), lengths) + 1
            for k, name in enumerate("ab"):  # sums of terms that depend on the turn and its place
                hashes[slots, k] = mixed(flat.field(name).to_numpy().view(np.uint64) * (weight | np.uint64(1)) + place.astype(np.uint64))
            running = np.cumsum(hashes, axis=0, dtype=np.uint64)
            first = ends - lengths + np.arange(len(lengths))
            running -= np.repeat(running[first], lengths + 1, axis=0)
            raw = running.tobytes()
            cuts = list(zip((first * WIDTH).tolist(), ((first + lengths + 1) * WIDTH).tolist()))
            by_turn = np.zeros(len(hashes), np.int64)
            by_turn[slots] = words
            yield pa.record_batch({
                "conv_id": batch.column(0), "path": pa.array([raw[a:b] for a, b in cuts], pa.binary()),
                "words": pa.ListArray.from_arrays(pa.array(np.append(first, len(hashes)), pa.int32()), pa.array(by_turn)),
                "total": np.add.reduceat(by_turn, first) if len(first) else np.empty(0, np.int64)})

    return ordered.mapInArrow(hash_prefixes, "conv_id long, path binary, words array<long>, total long")


def summed_prefixes(paths: DataFrame, values: list[str], columns: str) -> DataFrame:
    """Rows of every task's trie (see ``PrefixTrie.expand``) over ``paths``, with sums of the columns ``values``."""
    names = [column.split()[0] for column in columns.split(", ")]

    def emptied(trie: PrefixTrie) -> pa.RecordBatch:
        rows = trie.expand()
        return pa.RecordBatch.from_arrays([pa.array(rows[name]) if name not in ("prefix", "parent") else pa.array(rows[name], pa.binary())
                                           for name in names], names)

    def insert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PrefixTrie(len(values))
        for batch in batches:
            numbers = zip(*(column.to_pylist() for column in batch.columns[3:]))
            for conv_id, path, words, own in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), numbers):
                trie.insert(path.as_py(), words.values.to_numpy(), conv_id, own)
                if trie.turns >= HELD_TURNS:
                    yield emptied(trie)
                    trie = PrefixTrie(len(values))
        if trie.turns:
            yield emptied(trie)

    return paths.select("conv_id", "path", "words", *values).mapInArrow(insert, columns)


def digests_of_ids(paths: DataFrame) -> DataFrame:
    """``prefix, ends_sha256``: SHA-256 of the ascending, comma-joined ids of the conversations that end at each prefix.

    Ids are sorted by Spark and hashed as they stream by, so memory stays level however many
    conversations are equal.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, hashlib.sha256()
        for batch in batches:
            keys, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                text = ",".join(map(str, ids[start:end])).encode()
                if keys[start] == current:
                    running.update(b"," + text)
                    continue
                if current is not None:
                    yield pa.record_batch({"prefix": pa.array([current], pa.binary()), "ends_sha256": [running.hexdigest()]})
                current, running = keys[start], hashlib.sha256(text)
        if current is not None:
            yield pa.record_batch({"prefix": pa.array([current], pa.binary()), "ends_sha256": [running.hexdigest()]})

    ends = paths.select(F.expr(f"substring(path, -{WIDTH}, {WIDTH})").alias("prefix"), "conv_id")
    return ends.repartition("prefix").sortWithinPartitions("prefix", "conv_id").mapInArrow(digest, "prefix binary, ends_sha256 string")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    An opening is the first ``depth`` turns, compared by role and text; depth 0 is the root, which
    all conversations share. Returns ``conv_id`` (the smallest that opens so), ``depth``,
    ``parent_conv_id`` (the same for one turn less; null at the root), ``n_convs``, ``n_children``
    (different next turns), ``n_leaves`` (openings below, itself included, that nothing follows),
    ``saved_tokens`` (words read again and again below, itself included: all but the first reading
    of every turn) and ``ends_sha256`` (digest of the ids of the conversations that end here).

    Turns are ordered by ``turn``, null first; equal numbers by their contents' hash, and repeated
    rows count as turns of their own. Null roles and texts are empty ones. Rows without a
    ``conv_id`` are left out. ``conversations`` (conv_id) may name some that have no turn. An
    empty table has no root. The turns of one conversation, without their texts, must fit in a
    task's memory.
    """
    paths = staged(hashed_paths(turns, conversations))
    counted = summed_prefixes(paths.withColumn("one", F.lit(1)), ["one"],
                              "prefix binary, parent binary, depth long, words long, read long, ended long, conv_id long, sum0 long")
    same = [F.first(name).alias(name) for name in ("parent", "depth", "words", "read")]
    nodes = staged(counted.groupBy("prefix").agg(*same, F.min("conv_id").alias("conv_id"), F.sum("sum0").alias("n_convs"),
                                                 F.sum("ended").alias("ended")))

    # A node belongs to its smallest conversation, and so do the deeper nodes on that one's way. What
    # a conversation read before its own first node, others had read before it.
    before = F.col("read") - F.col("words")
    own = staged(nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.min(before).alias("shared"),
                                              F.max((F.col("ended") == F.col("n_convs")).cast("long")).alias("leaf")))
    values = paths.join(own, "conv_id", "left").withColumns({"shared": F.coalesce("shared", "total"), "leaf": F.coalesce("leaf", F.lit(0))})
    below = summed_prefixes(values, ["shared", "leaf"], "prefix binary, sum0 long, sum1 long")
    owned = nodes.join(own, "conv_id").withColumn("is_top", F.col("depth") == F.col("top"))
    above = nodes.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    parts = [
        owned.select("prefix", "conv_id", "depth", "n_convs", F.when(~F.col("is_top"), F.col("conv_id")).alias("parent_conv_id"),
                     (F.col("shared") + (F.col("n_convs") - 1) * before).alias("first_reading")),
        owned.where("is_top").join(above, "parent").select("prefix", "parent_conv_id"),
        nodes.where("parent is not null").select(F.col("parent").alias("prefix"), F.lit(1).alias("n_children")),
        below.select("prefix", F.col("sum0").alias("shared"), F.col("sum1").alias("n_leaves")),
        digests_of_ids(paths)]
    facts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("prefix").agg(
        *[F.max(name).alias(name) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "first_reading", "ends_sha256")],
        *[F.sum(name).alias(name) for name in ("n_children", "n_leaves", "shared")])
    return facts.select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves",
                        (F.col("shared") - F.col("first_reading")).alias("saved_tokens"),
                        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
