"""SentencePiece ids and decoded texts against the sentencepiece library."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from posada.llm import pieces

SCHEMA = "doc_id long, text string, ids string, _source int"
ROWS = [(1, None), (2, ""), (3, " "), (4, "Two  spaces,\tand a tab.\n\nNew lines "), (5, "<s> names </s> <unk> <0x41>"), (6, "▁a ▁"),
        (7, "é é 名前 🙂 \x00 Ａﬁ"), (8, "ab" * 40_000), (9, "word " * 20_000), (None, "no id"), (9, "tie"), (9, "tie")]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=pieces.model_file())


def test_invented_texts_get_the_ids_of_the_library(library):
    encoder, rng = pieces.PieceEncoder(pieces.model_file()), random.Random(5)
    for _ in range(20_000):
        text = "".join(rng.choices("  ▁ab\n\té́名ﬁA\x00<s>/0x'🙂　e thin", k=rng.randint(0, 16)))
        assert encoder.encode(text) == library.encode(text), text
    assert encoder.differing == 0


def test_both_agendas_merge_alike():
    encoder, rng = pieces.PieceEncoder(pieces.model_file()), random.Random(6)
    for _ in range(3000):
        word = "".join(rng.choices("▁thenriagé,.", k=rng.randint(1, 60)))
        assert encoder._merge_short(word) == encoder._merge_long(word)


def test_a_full_memory_changes_nothing(library, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_WORDS", 3)
    encoder = pieces.PieceEncoder(pieces.model_file())
    for text in ["one two three four one", "two two", "five one two six", "one"]:
        assert encoder.encode(text) == library.encode(text)


def test_a_word_is_merged_once_whatever_stands_beside_it(library, monkeypatch):
    encoder, merged = pieces.PieceEncoder(pieces.model_file()), []
    merge = encoder.merge
    monkeypatch.setattr(encoder, "merge", lambda word: merged.append(word) or merge(word))
    for text in ["the garden", "the garden.", "(garden) garden!!\nthe garden,"]:
        assert encoder.encode(text) == library.encode(text)
    assert merged.count("▁garden") == 1 and sum("garden" in word for word in merged) <= 2


def test_where_the_library_disagrees_its_ids_are_taken(library):
    encoder = pieces.PieceEncoder(pieces.model_file())
    encoder.merge = lambda word, merge=encoder.merge: merge(word)[::-1]
    text = "Unbelievable gardens, (again) and  again.\n"
    assert encoder.encode(text) == library.encode(text)
    assert encoder.differing > 0


def test_columns_are_added_and_round_trip(spark, library):
    docs = spark.createDataFrame([(*row, "replaced", 1) for row in ROWS], SCHEMA).repartition(3)
    encoded = pieces.encode_pieces(docs, pieces.model_file())
    found = pieces.decode_pieces(encoded, pieces.model_file(), text="decoded").collect()
    expected = [(doc_id, text, library.encode(text or "")) for doc_id, text in ROWS]
    assert sorted(((r["doc_id"], r["text"], r["ids"]) for r in found), key=str) == sorted(expected, key=str)
    assert all(r["decoded"] == library.decode(r["ids"]) for r in found)


def test_an_empty_table_and_null_ids(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert pieces.encode_pieces(empty, pieces.model_file()).count() == 0
    rows = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert [r["text"] for r in pieces.decode_pieces(rows, pieces.model_file()).collect()] == ["", ""]
