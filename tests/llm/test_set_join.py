"""Similar documents against all pairs in plain Python, on invented texts with many borderline cases."""

import random
import re
import string

import numpy as np
import pytest

from posada.llm import set_join

SCHEMA = "doc_id long, text string, component long, parts int"


def sets_of(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)))
    return {tuple(found[i:i + words]) for i in range(len(found) - words + 1)} or ({tuple(found)} if found else set())


def expected(rows, words, percent):
    sets = [sets_of(text, words) for _, text in rows]
    component = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and component[i] != component[j]:
                component = [component[j] if c == component[i] else c for c in component]
    smallest = {}
    for (doc_id, _), c in zip(rows, component):
        smallest[c] = min(smallest.get(c, 1e18), 1e18 if doc_id is None else doc_id)
    return sorted(((doc_id, len(s), None if smallest[c] == 1e18 else smallest[c])
                   for (doc_id, _), s, c in zip(rows, sets, component)), key=str)


def invented(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=60)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one TWO"), (6, "one two three"), (7, "É x y z"), (8, "é x y z"), (None, "lone text of no id")]
    for base in range(14):
        words = rng.choices(vocabulary, k=rng.choice([8, 9, 12, 30, 90, 300]))
        for _ in range(8):
            copy = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 40))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((1000 - len(rows), " ".join(copy + (passage if base % 3 == 0 else []))))
    return rows + rows[-2:]


@pytest.mark.parametrize("words, percent, group", [(4, 85, 512), (5, 80, 8)])
def test_components_match_all_pairs(spark, monkeypatch, words, percent, group):
    monkeypatch.setattr(set_join, "GROUP_SETS", group)
    rows = invented(words)
    docs = spark.createDataFrame([(*row, 1, 1) for row in rows], SCHEMA)
    found = sorted((tuple(r) for r in set_join.link_similar(docs, words, percent).collect()), key=str)
    assert found == expected(rows, words, percent)


def test_similar_sets_always_share_a_signature():
    rng = np.random.default_rng(2)
    for percent in (80, 85):
        index = set_join.BandIndex(percent)
        for size in [*range(1, 60), 95, 96, 190, 400, 1500] * 6:
            a = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
            lost = int(rng.integers(0, size * (100 - percent) // 100 + 1))
            kept = rng.permutation(a)[lost:]
            grown = rng.integers(0, 2**64, int(rng.integers(0, size // 4 + 1)), dtype=np.uint64)
            b = np.unique(np.concatenate([kept, grown]))
            if 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b)) and lost + len(grown):
                assert len(np.intersect1d(index.signatures(a), index.signatures(b))), (size, lost, len(grown))


def test_texts_are_read_again_only_where_needed(spark):
    texts = spark.range(20_000).selectExpr("id as doc_id", "xxhash64(id) as text_hash", "string(id) as text")
    kept = {r["doc_id"] for r in set_join.having_text_of(texts, texts.where("doc_id % 100 = 3").select("text_hash")).collect()}
    assert set(range(3, 20_000, 100)) <= kept and len(kept) < 210


def test_an_empty_table_gives_no_rows(spark):
    assert set_join.link_similar(spark.createDataFrame([], SCHEMA)).count() == 0
