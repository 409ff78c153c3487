"""Language, toxicity and leak search on invented texts: held-out accuracy and odd rows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from posada.llm import language, leaks, toxicity
from posada.llm.words import ALPHANUMERIC, find_words, hash_words

SYLLABLES = {"aa": "ka lo mi ne ru".split(), "bb": "sch ung ver ich zt".split()}


def prose(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, lang, 30), lang, 1.5) for i in range(60) for lang in SYLLABLES]
    schema = "doc_id long, text string, lang string, score double"
    model = language.train(spark.createDataFrame(rows[:80] + [(1, None, "aa", 0.0), (2, "x", None, 0.0)], schema))
    odd = [(900, None, "aa", 0.0), (901, "", "aa", 0.0), (902, "12 !", None, 0.0), (None, prose(rng, "bb", 9000), "bb", 0.0)]
    found = language.predict(spark.createDataFrame(rows[80:] + odd, schema), model).collect()
    assert all(r["lang_pred"] == r["lang"] for r in found if r["doc_id"] not in (900, 901, 902))
    assert {r["lang_pred"] for r in found if r["doc_id"] in (900, 901, 902)} == {"und"}
    assert all(0 <= r["score"] <= 1 for r in found)
    nothing = language.train(spark.createDataFrame([], schema))
    assert language.predict(spark.createDataFrame(rows[:1], schema), nothing).first()["lang_pred"] == "und"


def test_texts_in_a_language_never_learnt_are_unfamiliar(spark):
    rng = random.Random(7)
    schema = "doc_id long, text string, lang string, familiar string"
    model = language.train(spark.createDataFrame([(i, prose(rng, lang, 40), lang, "") for i in range(80) for lang in SYLLABLES], schema))
    known = [(i, prose(rng, lang, n), lang, "") for i, (lang, n) in enumerate((lang, n) for lang in SYLLABLES for n in (1, 2, 5, 40, 3000))]
    known += [(20, f"{known[3][1]} 0x7f3a9b 4539 1488 {known[2][1]}", "aa", ""), (21, "ok", "aa", "")]
    foreign = ["Это предложение написано на другом языке", "fjord hvaler quizzically jumped " * 9, "这是一个从未见过的语言写成的句子", None, "", "12 !"]
    rows = spark.createDataFrame(known + [(100 + i, text, None, "") for i, text in enumerate(foreign)], schema)
    assert {r["doc_id"] for r in language.predict(rows, model).where("familiar").collect()} == {r[0] for r in known}


def test_maximal_segments_match_their_definition():
    """The best segment, then the same to its left and right (Ruzzo and Tompa's definition)."""
    def by_definition(scores, shift=0):
        spans = [(round(sum(scores[a:b]), 6), a - b, -a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        if not spans or max(spans)[0] <= 0:
            return []
        total, length, a = max(spans)
        a, b = -a, -a - length
        return by_definition(scores[:a], shift) + [(a + shift, b - 1 + shift, total)] + by_definition(scores[b:], shift + b)

    rng = random.Random(4)
    for _ in range(200):
        scores = [rng.uniform(-2, 1.5) for _ in range(12)]
        found = [(a, b, round(s, 6)) for a, b, s in toxicity.segments(np.array(scores))]
        assert [f[:2] for f in found] == [f[:2] for f in by_definition(scores)]


def test_toxicity_of_held_out_texts(spark):
    """The insults are made-up words."""
    rng = random.Random(2)
    insults = ["grumpf", "blarghe", "zonkor"]
    rows = []
    for i in range(600):
        words = prose(rng, "aa", 60).split()
        if i % 4 == 0:
            for _ in range(4):
                words[rng.randrange(60)] = rng.choice(insults)
        rows.append((i, " ".join(words), int(i % 4 == 0), "clash"))
    schema = "doc_id long, text string, toxic int, passages string"
    labelled = spark.createDataFrame(rows[:450], schema)
    model = toxicity.train(labelled, labelled)
    scored = toxicity.score_toxicity(spark.createDataFrame(rows[450:] + [(None, None, 0, ""), (901, "", 0, "")], schema), model)
    found = {r["doc_id"]: r["score"] for r in scored.collect()}
    assert sum((found[i] >= 0.5) == toxic for i, _, toxic, _ in rows[450:]) >= 0.95 * 150
    assert found[None] < 0.5 and found[901] < 0.5


def words_of(text):
    data = np.frombuffer(text.encode(), np.uint8)
    return hash_words(data, *find_words(data, np.array([0, len(data)]), ALPHANUMERIC)[:2])


def test_leaks_word_for_word_and_reworded(spark):
    rng = random.Random(3)
    items = [(i, prose(rng, "aa", 40)) for i in range(20)] + [(98, None), (99, "too short")]
    docs = [(i, prose(rng, "aa", 300), 0) for i in range(60)]
    reworded = items[5][1].split()
    reworded[4:20:5] = ["other"] * 4
    docs += [(100, f"{docs[0][1]} {items[3][1]} {docs[1][1]}", 0), (101, f"{docs[2][1]} {' '.join(reworded)} end", 0), (102, None, 0), (None, "", 0)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in leaks.find_leaks(docs, benchmark).collect()} == {(100, 3), (101, 5)}
    assert leaks.drop_leaked(docs, benchmark).count() == 62
    assert leaks.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_directions_come_from_the_passages_of_all_documents(spark, monkeypatch):
    """Against the same rounds on the whole matrix of passages."""
    monkeypatch.setattr(leaks, "DIRECTIONS", 4)
    monkeypatch.setattr(leaks, "PAIRS_HELD", 50_000)
    rng = random.Random(4)
    texts = [" ".join(f"w{int(rng.triangular(0, 90, 0))}" for _ in range(rng.choice([0, 3, 12, 95]) if i < 300 else 9)) for i in range(9_000)]
    hashes = [words_of(text) for text in texts]
    used = np.unique(leaks.buckets_of(np.concatenate(hashes)))[::2]
    weights = np.zeros(leaks.BUCKETS, np.float32)
    weights[used] = np.random.default_rng(1).uniform(1, 3, len(used))
    passages = [words[k:k + 40] for words in hashes for k in range(0, len(words), 40)]
    matrix = np.array([np.bincount(leaks.buckets_of(words), minlength=leaks.BUCKETS)[used] * weights[used] for words in passages])
    expected = np.random.default_rng(11).standard_normal((len(used), 4))
    for _ in range(2):
        expected = np.linalg.qr(matrix.T @ (matrix @ expected))[0]
    docs = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string")
    found = leaks.latent_directions(docs, weights, [])[used]
    assert np.allclose(found @ found.T, expected @ expected.T, atol=1e-4)


def test_every_item_is_searched_for_in_some_pass(spark, monkeypatch):
    monkeypatch.setattr(leaks, "ITEMS_PER_PASS", 3)
    rng = random.Random(5)
    items = [(i, prose(rng, "aa", 40)) for i in range(8)]
    docs = spark.createDataFrame([(i, f"{prose(rng, 'aa', 200)} {text} {prose(rng, 'aa', 50)}") for i, text in items], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in leaks.find_leaks(docs, benchmark).collect()} == {(i, i) for i in range(8)}
    assert leaks.drop_leaked(docs, benchmark).count() == 0


def test_short_items_are_found_word_for_word(spark):
    """Against a plain search for the words of every item in the words of every text."""
    rng = random.Random(9)
    texts = [(i, " ".join(rng.choices("abcd", k=rng.randint(0, 30)))) for i in range(60)] + [(60, None), (61, "A, b.\nC d")]
    items = [(i, " ".join(rng.choices("abcd", k=1 + i % 7))) for i in range(30)] + [(30, "a b c d"), (31, "A b, c d!"), (32, "?"), (33, None)]

    def places(text, item):
        words, own = ([w.strip("?.,!") for w in (t or "").lower().split()] for t in (text, item))
        return [k for k in range(len(words) - len(own) + 1) if words[k:k + len(own)] == own] if own and own != [""] else []

    expected = {(d, i, 1.0, at[0], at[0] + len(item.split()) - 1) for d, text in texts for i, item in items if (at := places(text, item))}
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {tuple(r) for r in leaks.find_leaks(docs, benchmark).collect()} == expected
    counted = {d for d, i, *_ in expected if len(items[i][1].split()) >= leaks.SHORTEST_LEAK}
    assert {r["doc_id"] for r in leaks.drop_leaked(docs, benchmark).collect()} == {d for d, _ in texts} - counted


@pytest.mark.parametrize("length", [8, 31, 500, 766, 2000, 9000])
def test_items_of_any_length_are_found(length):
    """Word for word and with every sixth word changed, at any place."""
    rng = random.Random(length)
    draw = np.random.default_rng(6)
    text = prose(rng, "aa", length)
    projection = np.zeros((leaks.BUCKETS, leaks.DIRECTIONS), np.float32)
    telling = np.unique(leaks.buckets_of(words_of(text)))
    projection[telling] = draw.standard_normal((len(telling), leaks.DIRECTIONS))
    changed = " ".join("other" if k % 6 == 2 else word for k, word in enumerate(text.split()))
    searcher = leaks.Searcher([leaks.Item(7, words_of(text))], projection)
    texts = [f"{prose(rng, 'bb', before)} {held} {prose(rng, 'bb', 70)}" for before in (1, 60, 1003) for held in (text, changed)]
    found = list(searcher.search(pa.array([*texts, prose(rng, "bb", 2 * length), None])))
    assert [set(hits) for hits in found] == [{7}] * 6 + [set()] * 2
    assert all(found[k][7][0] == 1 for k in (0, 2, 4))


def test_common_subsequence_matches_its_definition(monkeypatch):
    rng = random.Random(8)
    for block in (3, 7, 4096):
        monkeypatch.setattr(leaks, "BLOCK", block)
        for _ in range(60):
            a, b = rng.choices(range(5), k=rng.randint(1, 25)), rng.choices(range(5), k=rng.randint(0, 25))
            best = [0] * (len(b) + 1)
            for x in a:
                before = list(best)
                for j, y in enumerate(b):
                    best[j + 1] = before[j] + 1 if x == y else max(before[j + 1], best[j])
            assert leaks.Item(0, np.array(a)).common(b) == best[-1]
