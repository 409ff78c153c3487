"""Pack whole documents, in their order, into token sequences of a fixed length.

Each task lays its documents end to end and chooses the cuts between sequences by dynamic
programming: a cut costs the padding of the sequence that it ends, plus a penalty unless a
document ends there. The cheapest start of each sequence comes from a monotone queue over
the last ``length`` tokens, so the work is linear in the number of possible cuts.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.llm.encoding import encoder
from posada.llm.words import spread

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1
#: What a cut costs, in tokens of padding: after a sentence, and anywhere else.
SENTENCE_CUT = 2
INNER_CUT = 24
#: Where no sentence ends, a cut is possible after so many tokens.
INNER_STEP = 64
#: Tokens whose cuts are chosen together; it bounds a task's memory.
BLOCK_TOKENS = 4_000_000
#: Sequence ids of one task start at its number times this.
IDS_PER_TASK = 1 << 40

PIECE = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def possible_cuts(ids: np.ndarray, document_ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions after which a sequence may end, from 0 to the last, and the penalty of each."""
    cuts = np.union1d(np.flatnonzero(ends_sentence[ids]) + 1, np.append(document_ends, 0))
    steps = (np.diff(cuts) - 1) // INNER_STEP
    inner = np.repeat(cuts[:-1], steps) + (spread(np.zeros_like(steps), steps) + 1) * INNER_STEP
    every = np.union1d(cuts, inner)
    penalties = np.full(len(every), SENTENCE_CUT)
    penalties[np.searchsorted(every, inner)] = INNER_CUT
    penalties[np.searchsorted(every, document_ends)] = 0
    return every, penalties


def choose_cuts(cuts: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Sequence boundaries from 0 to the last cut at the least padding plus penalties.

    Neighbouring ``cuts`` are at most ``length`` apart. A sequence needs no padding where its
    length is a power of two, so the rest at the end is split into such lengths when that is
    cheaper than padding it.
    """
    at, penalty = cuts.tolist(), penalties.tolist()
    total, back, keys = at[-1], [0] * len(at), [0] * len(at)
    starts = deque([0])
    last, least = 0, None
    for j in range(len(at)):
        here = at[j]
        if j:
            while here - at[starts[0]] > length:
                starts.popleft()
            back[j] = starts[0]
            # key: cost up to this cut plus its position, so that padding needs no second term
            keys[j] = keys[starts[0]] + length + penalty[j]
            while starts and keys[starts[-1]] >= keys[j]:
                starts.pop()
            starts.append(j)
        if total - here <= length and j < len(at) - 1:
            rest = total - here
            cost = keys[j] - here + min(length - rest, INNER_CUT * (rest.bit_count() - 1))
            if least is None or cost < least:
                last, least = j, cost
    chosen, rest = [total], total - at[last]
    if length - rest > INNER_CUT * (rest.bit_count() - 1):
        for bit in range(rest.bit_length()):
            if rest >> bit & 1:
                chosen.append(chosen[-1] - (1 << bit))
        chosen.pop()
    while last:
        chosen.append(at[last])
        last = back[last]
    return [0, *reversed(chosen)]


def pack_documents(docs: DataFrame, rank_file: str, length: int = SEQUENCE_LENGTH, with_ids: bool = False) -> DataFrame:
    """Split ``docs`` into pieces that fill sequences of at most ``length`` tokens.

    A document is its encoded text and then the id 1; a null or empty text is that id alone.
    Returns one row per piece: ``doc_id`` as given, ``start`` and ``length`` in the document's
    ids, ``ids_crc32`` over them as unsigned little-endian 32-bit numbers, ``doc_tokens``, and
    its place ``sequence_id, offset``; ``with_ids`` adds the ``ids``. Pieces of a sequence lie
    end to end from offset 0 and every id is in exactly one piece. Repeated rows are packed as
    often as they occur, other columns are ignored, and an empty table gives no rows.

    Documents are packed where they are read: nothing is shuffled, and a task that runs again
    gives the same sequences the same ids.
    """
    columns = docs.select("doc_id", F.col("text").cast("string").alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(rank_file)
        ends_sentence = np.array([t.rstrip(b"\"')")[-1:] in (b".", b"!", b"?", b"\n") for t in encode.tokens])
        next_id = TaskContext.get().partitionId() * IDS_PER_TASK

        def packed(doc_ids: list[pa.Array], held: list[np.ndarray]) -> pa.RecordBatch:
            nonlocal next_id
            ids, sizes = np.concatenate(held), np.fromiter(map(len, held), np.int64)
            ends = np.cumsum(sizes)
            bounds = np.array(choose_cuts(*possible_cuts(ids, ends, ends_sentence), length))
            pieces = np.union1d(bounds, ends)
            starts, sizes_of = pieces[:-1], np.diff(pieces)
            document = np.searchsorted(ends, starts, "right")
            sequence = np.searchsorted(bounds, starts, "right") - 1
            wide = ids.astype("<u4")
            spans = list(zip(starts.tolist(), pieces[1:].tolist()))
            columns = {"doc_id": pa.concat_arrays(doc_ids).take(pa.array(document)),
                       "start": starts - (ends - sizes)[document], "length": sizes_of,
                       "ids_crc32": np.array([zlib.crc32(wide[a:b]) for a, b in spans], np.int64),
                       "doc_tokens": sizes[document], "sequence_id": next_id + sequence,
                       "offset": starts - bounds[sequence]}
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(pa.array(pieces, pa.int32()), pa.array(ids.astype(np.int32)))
            next_id += len(bounds) - 1
            return pa.record_batch(columns)

        doc_ids, held, waiting = [], [], 0
        for batch in batches:
            row = taken = 0
            for row, ids in enumerate(encode.encode(batch.column(1)), 1):
                held.append(np.append(ids, np.uint16(END_OF_DOCUMENT)))
                waiting += len(held[-1])
                if waiting >= BLOCK_TOKENS:
                    yield packed([*doc_ids, batch.column(0).slice(taken, row - taken)], held)
                    doc_ids, held, waiting, taken = [], [], 0, row
            doc_ids.append(batch.column(0).slice(taken))
        if held:
            yield packed(doc_ids, held)

    kind = columns.schema["doc_id"].dataType.simpleString()
    return columns.mapInArrow(pack, f"doc_id {kind}, {PIECE}" + ", ids array<int>" * with_ids)
