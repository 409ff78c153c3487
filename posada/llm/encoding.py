"""Byte-level BPE encoding of whole texts inside Spark tasks."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken

from posada.llm.words import BYTE_VALUES, find_words, hash_words, spread, text_slices

#: How the vocabulary splits a text into pieces before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Ends a document in a text; the vocabulary gives it the first id after those of the rank file.
END_OF_TEXT = "<|endoftext|>"
#: Words remembered per worker, and the most ids of one (about 70 MB).
REMEMBERED_WORDS = 1 << 21
LONGEST_REMEMBERED = 11

#: Bytes that white space can begin with, and white space after a space or at the end.
_MAYBE_SPACE = np.isin(np.arange(256), [*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3])
_BETWEEN_SPACES = np.arange(256) != 32
_END_OF_TEXT = re.compile(re.escape(END_OF_TEXT).encode())
_SPACE_BEFORE_SPACE = re.compile(r" (?:\s|\Z)")


def rank_file(tokenizer_dir: str | None = None) -> str:
    """Path of the rank file in ``tokenizer_dir`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Encode texts to ids, remembering the ids of words already seen.

    A space that a non-space follows always starts a new piece, so the words between single
    spaces can be encoded one by one. Prose repeats its words: a table with one slot per hash
    value holds their ids, and only words missing there go through the byte merges. Texts with
    runs of white space or with END_OF_TEXT, which has an id of its own, are encoded whole.
    """

    def __init__(self, path: str):
        ranks = read_ranks(path)
        self._bpe = tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                      special_tokens={END_OF_TEXT: len(ranks)})
        self.tokens = [*(token for token, _ in sorted(ranks.items(), key=lambda item: item[1])), END_OF_TEXT.encode()]
        self._after_space = np.array([token.startswith(b" ") for token in self.tokens])
        self._hashes = np.zeros(REMEMBERED_WORDS, np.uint64)
        self._lengths = np.zeros(REMEMBERED_WORDS, np.uint8)
        self._ids = np.zeros((REMEMBERED_WORDS, LONGEST_REMEMBERED), np.uint16)

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self._bpe.encode(text, allowed_special="all"), np.uint16)

    def _encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, each with a space before it, and the number of ids of each."""
        hashes = hash_words(data, starts, ends, BYTE_VALUES)
        slots = (hashes & np.uint64(REMEMBERED_WORDS - 1)).astype(np.int64)
        seen = self._hashes[slots] == hashes
        unseen = np.flatnonzero(~seen)
        lengths = self._lengths[slots].astype(np.int64)
        new_hashes, first, which = np.unique(hashes[unseen], return_index=True, return_inverse=True)
        spans = zip(starts[unseen[first]].tolist(), ends[unseen[first]].tolist())
        raw = data.tobytes()
        new = self._whole("".join([" " + raw[a:b].decode() for a, b in spans]))
        cuts = np.append(np.flatnonzero(self._after_space[new]), len(new))
        new_lengths = np.diff(cuts)
        lengths[unseen] = new_lengths[which]
        begin = np.cumsum(lengths) - lengths
        ids = np.empty(int(lengths.sum()), np.uint16)
        ids[spread(begin[seen], lengths[seen])] = self._ids.ravel()[spread(slots[seen] * LONGEST_REMEMBERED, lengths[seen])]
        ids[spread(begin[unseen], lengths[unseen])] = new[spread(cuts[which], lengths[unseen])]
        slots, kept = slots[unseen[first]], np.flatnonzero(new_lengths <= LONGEST_REMEMBERED)
        _, last = np.unique(slots[kept][::-1], return_index=True)
        kept = kept[::-1][last]  # one word for each slot
        self._hashes[slots[kept]], self._lengths[slots[kept]] = new_hashes[kept], new_lengths[kept]
        target = spread(slots[kept] * LONGEST_REMEMBERED, new_lengths[kept])
        self._ids.ravel()[target] = new[spread(cuts[kept], new_lengths[kept])]
        return ids, lengths

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each whole text of a string array; none for a null or empty one."""
        for _, data, offsets in text_slices(texts):
            following = np.append(data[1:], np.uint8(32))
            following[offsets[1:-1][offsets[1:-1] > 0] - 1] = 32
            odd = np.zeros(len(offsets) - 1, bool)
            odd[np.searchsorted(offsets, np.flatnonzero((data == 32) & _MAYBE_SPACE[following]), "right") - 1] = True
            text = {row: data[offsets[row]:offsets[row + 1]].tobytes().decode() for row in np.flatnonzero(odd).tolist()}
            whole = {row: self._whole(t) for row, t in text.items() if _SPACE_BEFORE_SPACE.search(t)}
            ends = [found.start() for found in _END_OF_TEXT.finditer(data)]
            for row in set((np.searchsorted(offsets, ends, "right") - 1).tolist()) - set(whole):
                whole[row] = self._whole(data[offsets[row]:offsets[row + 1]].tobytes().decode())
            starts, ends, first = find_words(data, offsets, _BETWEEN_SPACES)
            lead = np.isin(starts, offsets[:-1])  # no space before them
            lead[spread(first[list(whole)], first[[r + 1 for r in whole]] - first[list(whole)])] = True
            ids, lengths = self._encode_words(data, starts[~lead], ends[~lead])
            sums = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(~lead)])[first]].tolist()
            for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), first[:-1].tolist())):
                if row in whole:
                    yield whole[row]
                elif b < len(starts) and starts[b] == a and b < first[row + 1]:
                    yield np.concatenate([self._whole(data[a:ends[b]].tobytes().decode()), ids[sums[row]:sums[row + 1]]])
                else:
                    yield ids[sums[row]:sums[row + 1]]


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder per Python worker."""
    return Encoder(path)
