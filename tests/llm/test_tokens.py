"""Encoding, length histogram and packing against plain Python over small rows."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from posada.llm import encoding, packing, token_lengths

ROWS = [(3, "One sentence. And another one!\nA new line."), (1, None), (2, ""), (2, ""), (None, "no id"),
        (9, "a  b   c \n d\t e "), (8, "word " * 3000), (7, "x" * 9000), (6, "ü «é» 名前 <|endoftext|> 's"), (11, "<|endoftext|>"), (12, "a <|endoftext|><|endoftext|>b. <|endoftext|> c"), (13, "<|endoftext |> <|"), (5, "Tie."), (5, "Tie.")]
SCHEMA = "doc_id long, text string, length int, ids string"


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return {text: tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in ROWS}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, 1, "clash") for row in ROWS], SCHEMA).repartition(3)


def test_encoder_gives_the_ids_of_the_tokenizer_file(ids):
    encode = encoding.Encoder(encoding.rank_file())
    for _ in range(2):  # the second time from memory
        found = encode.encode(pa.array([text for _, text in ROWS]))
        assert [x.tolist() for x in found] == [ids[text] for _, text in ROWS]


def test_context_limits_match_the_lengths(spark, docs, ids):
    lengths = np.array([len(ids[text]) for _, text in ROWS])
    histogram = token_lengths.length_histogram(docs, encoding.rank_file())
    rows = {r["length"]: r for r in token_lengths.context_limits(histogram).collect()}
    assert set(rows) == set(lengths.tolist())
    for limit, row in rows.items():
        assert row["documents"] == (lengths == limit).sum() and row["documents_over"] == (lengths > limit).sum()
        assert row["tokens_kept"] == np.minimum(lengths, limit).sum()
        assert row["tokens_cut"] == np.maximum(lengths - limit, 0).sum()
        assert row["share_within"] == pytest.approx((lengths <= limit).mean())
    (cut,) = token_lengths.cut_at(histogram, [100]).collect()
    assert cut["tokens_kept"] == np.minimum(lengths, 100).sum() and cut["documents_over"] == (lengths > 100).sum()


@pytest.mark.parametrize("length", [64, 2048])
def test_packing_puts_every_id_in_one_piece(docs, ids, length):
    pieces = packing.pack_documents(docs, encoding.rank_file(), length, with_ids=True).collect()
    whole = {row: [*ids[row[1]], 1] for row in ROWS}
    by_id = {}
    for p in sorted(pieces, key=lambda p: (p["start"])):
        assert p["ids_crc32"] == zlib.crc32(np.array(p["ids"], "<u4").tobytes()) and len(p["ids"]) == p["length"]
        by_id.setdefault(p["doc_id"], []).append(p)
    for (doc_id, _), expected in whole.items():
        copies = sum(row[0] == doc_id for row in ROWS)
        assert sum(p["length"] for p in by_id[doc_id]) == copies * len(expected)
        if copies == 1:
            assert [i for p in by_id[doc_id] for i in p["ids"]] == expected
    places = sorted((p["sequence_id"], p["offset"], p["length"]) for p in pieces)
    for (s, offset, n), (t, following, _) in zip(places, places[1:]):
        assert following == (offset + n if s == t else 0) and offset + n <= length


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(1)
    for _ in range(60):
        cuts = np.concatenate([[0], np.cumsum(rng.integers(1, 9, 14))])
        penalties = rng.choice([0, 2, 24], len(cuts))
        best = {0: 0}
        for j in range(1, len(cuts)):
            best[j] = min(best[i] + 16 - (cuts[j] - cuts[i]) + penalties[j] for i in range(j) if cuts[j] - cuts[i] <= 16)
        rest = [(best[i], int(cuts[-1] - cuts[i])) for i in range(len(cuts) - 1) if cuts[-1] - cuts[i] <= 16]
        least = min(b + min(16 - r, packing.INNER_CUT * (r.bit_count() - 1)) for b, r in rest)
        chosen = packing.choose_cuts(cuts, penalties, 16)
        sizes = np.diff(chosen)
        inner = [penalties[np.searchsorted(cuts, c)] if c in cuts else packing.INNER_CUT for c in chosen[1:-1]]
        padding = [0 if int(n).bit_count() == 1 else 16 - n for n in sizes]
        assert sizes.min() > 0 and sizes.max() <= 16 and sum(padding) + sum(inner) <= least + packing.INNER_CUT * 4


def test_an_empty_table_gives_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert packing.pack_documents(empty, encoding.rank_file()).count() == 0
    assert token_lengths.context_limits(token_lengths.length_histogram(empty, encoding.rank_file())).count() == 0
