"""SentencePiece encoding and decoding of whole texts, for vocabularies built by merges.

Texts are cut into words between any two characters that stand together in no piece, such as a
letter and a full stop, since no merge can cross there. A word starts as single characters; an
agenda of all neighbouring pairs that form a piece, best score first, decides which to merge next.
Frequent words are remembered, so each goes through its merges about once in a worker. Every new
word is also given to the sentencepiece library.
"""

from __future__ import annotations

import os
import struct
import sys
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, repeat
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: Words that are remembered until the next so many are met (about 100 MB per worker), and the most characters of one.
REMEMBERED_WORDS = 200_000
LONGEST_REMEMBERED = 48
#: Low bits of an agenda entry, which hold a place in the word.
PLACE_BITS = 40
LAST_PLACE = (1 << PLACE_BITS) - 1
#: The agenda of a word up to this length is a plain list by place, which is quicker to search than a heap is to keep.
SHORT_WORD = 40
_NO_PIECE = 1 << 40


def model_file(tokenizer_dir: str | None = None) -> str:
    """Path of the piece model in ``tokenizer_dir`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceEncoder:
    """Ids of texts under one model; ``differing`` counts the words on which the library disagreed."""

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        numbers = range(self.library.get_piece_size())
        ordinary = [i for i in numbers if not (self.library.is_byte(i) or self.library.is_control(i)
                                               or self.library.is_unknown(i) or self.library.is_unused(i))]
        self.ids = {self.library.id_to_piece(i): i for i in ordinary}
        scores = {piece: self.library.get_score(i) for piece, i in self.ids.items()}
        places = {score: place for place, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self._ranks = {piece: places[score] for piece, score in scores.items()}
        pairs = {pair for piece in self.ids for pair in zip(piece, piece[1:])}
        inner = sorted(set(chain.from_iterable(pairs)))
        #: For every code point its place among the characters of longer pieces, from 1, or 0; and which of them never stand together.
        self._places = np.zeros(sys.maxunicode + 1, np.int32)
        self._places[list(map(ord, inner))] = np.arange(1, len(inner) + 1)
        self._cuts = np.ones((len(inner) + 1, len(inner) + 1), bool)
        for pair in pairs:
            self._cuts[tuple(self._places[list(map(ord, pair))])] = False
        #: A character that is in no piece, to keep words apart for the library.
        self._apart = next(character for character in map(chr, range(1, sys.maxunicode)) if not any(character in piece for piece in self.ids))
        self.bytes = [self.library.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        self.differing = 0
        #: Ids of words as 32-bit numbers: those met lately, and the same from before.
        self._words: dict[str, bytes] = {}
        self._earlier: dict[str, bytes] = {}

    def merge(self, word: str) -> list[int]:
        """Ids of one word: the best-scored pair is merged first, of equal ones the leftmost."""
        symbols = self._merge_short(word) if len(word) <= SHORT_WORD else self._merge_long(word)
        try:
            return [self.ids[symbol] for symbol in symbols]
        except KeyError:
            ids: list[int] = []
        for symbol in symbols:
            if symbol in self.ids:
                ids.append(self.ids[symbol])
            else:  # a character that is no piece
                ids += [self.bytes[value] for value in symbol.encode()]
        return ids

    def _merge_short(self, word: str) -> list[str]:
        symbols, rank = list(word), self._ranks.get
        agenda = list(map(rank, map(add, symbols, symbols[1:]), repeat(_NO_PIECE)))
        while agenda and (best := min(agenda)) != _NO_PIECE:
            left = agenda.index(best)
            symbols[left] += symbols.pop(left + 1)
            del agenda[left]
            if left:
                agenda[left - 1] = rank(symbols[left - 1] + symbols[left], _NO_PIECE)
            if left < len(agenda):
                agenda[left] = rank(symbols[left] + symbols[left + 1], _NO_PIECE)
        return symbols

    def _merge_long(self, word: str) -> list[str]:
        """The same with a heap.

        An entry of the agenda is the pair's rank and its left place in one number. It is out of
        date when what stands there now has another rank.
        """
        symbols, rank, end = [*word, ""], self._ranks.get, len(word)
        agenda = [best << PLACE_BITS | left for left, pair in enumerate(map(add, symbols, symbols[1:end]))
                  if (best := rank(pair)) is not None]
        heapify(agenda)
        after, before = list(range(1, end + 1)), list(range(-1, end))
        while agenda:
            entry = heappop(agenda)
            left = entry & LAST_PLACE
            right = after[left]
            if right == end or not symbols[left] or rank(pair := symbols[left] + symbols[right]) != entry >> PLACE_BITS:
                continue
            symbols[left], symbols[right] = pair, ""
            following = after[left] = after[right]
            before[following] = left
            if following < end and (best := rank(pair + symbols[following])) is not None:
                heappush(agenda, best << PLACE_BITS | left)
            if (earlier := before[left]) >= 0 and (best := rank(symbols[earlier] + pair)) is not None:
                heappush(agenda, best << PLACE_BITS | earlier)
        return [symbol for symbol in symbols if symbol]

    def words(self, text: str) -> list[str]:
        """``text`` cut wherever no merge can cross."""
        places = self._places.take(np.frombuffer(text.encode("utf-32-le"), np.int32))
        cuts = [0, *(np.flatnonzero(self._cuts.take(places[:-1] * len(self._cuts) + places[1:])) + 1).tolist(), len(text)]
        return list(map(text.__getitem__, map(slice, cuts, cuts[1:])))

    def checked(self, words: list[str]) -> list[list[int]]:
        """Ids of each word; where the library disagrees, its own.

        It is given all words in a row, and each by itself only if the ids differ.
        """
        found, apart = list(map(self.merge, words)), self.merge(self._apart)
        # The library puts one space before a text by itself.
        if self._library_ids(words) != self.merge(SPACE) + list(chain.from_iterable(apart + ids for ids in found)):
            before = len(self._library_ids([""]))
            for place, word in enumerate(words):
                expected = self._library_ids([word])[before:]
                if found[place] != expected:
                    self.differing += 1
                    found[place] = expected
        return found

    def _library_ids(self, words: list[str]) -> list[int]:
        """What the library gives for a space and all words, each after the character that keeps them apart."""
        return self.library.encode(self._apart.join(["", *words]).replace(SPACE, " "))

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text; a null or empty one has none."""
        return self.id_array(text).tolist()

    def id_array(self, text: str | None) -> np.ndarray:
        """The same as an array of 32-bit numbers."""
        if not text:
            return np.empty(0, np.int32)
        words = self.words(SPACE + text.replace(" ", SPACE))
        known, earlier, new = self._words, self._earlier, []
        for word in set(words).difference(known):
            if word in earlier:
                known[word] = earlier[word]
            else:
                new.append(word)
        if new:
            known.update((word, struct.pack(f"{len(ids)}i", *ids)) for word, ids in zip(new, self.checked(new)))
        found = np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32)
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                del known[word]
        if len(known) > REMEMBERED_WORDS:
            self._words, self._earlier = {}, known
        return found


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with a column ``ids`` (array of int) for the pieces of its column ``text``.

    The ids are those of the sentencepiece library for the model at ``path``, without begin and
    end ids. Names of control pieces in a text are ordinary text. A null or empty text has no
    ids. A column named like ``ids`` is replaced; all other columns and repeated rows stay.
    """
    return _with_column(docs, text, "string", ids, "array<int>", path, "encode")


def decode_pieces(rows: DataFrame, path: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``rows`` with a column ``text`` for the pieces in its column ``ids``; null or no ids give an empty text."""
    return _with_column(rows, ids, "array<int>", text, "string", path, "decode")


def _with_column(rows: DataFrame, source: str, kind: str, target: str, made: str, path: str, way: str) -> DataFrame:
    """Add ``target``, made from ``source`` batch by batch; no row leaves its partition."""
    kept = [F.col(f"`{name}`") for name in rows.columns if name != target]
    unused = "_" * (1 + max(map(len, rows.columns)))  # no other column is called so
    shaped = rows.select(*kept, F.col(f"`{source}`").cast(kind).alias(unused))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(path)
        for batch in batches:
            values = batch.column(batch.num_columns - 1)
            if way == "encode":
                ids = [encoder.id_array(value.as_py()) for value in values]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                column = pa.ListArray.from_arrays(ends, np.concatenate(ids or [np.empty(0, np.int32)]))
            else:
                ids = (value.values.to_numpy().tolist() if value.is_valid else [] for value in values)
                column = pa.array(map(encoder.library.decode, ids), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], column], [*batch.schema.names[:-1], target])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in shaped.schema.fields[:-1]]
    return shaped.mapInArrow(convert, ", ".join([*fields, f"`{target}` {made}"]))
