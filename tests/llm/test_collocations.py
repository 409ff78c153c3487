"""Collocations against plain counting of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from posada.llm import collocations

SCHEMA = "doc_id long, text string, lang string, n long, size string"


def expected(rows, longest, threshold, top):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            counts[lang].update(tuple(found[i:i + k]) for k in range(1, longest + 1) for i in range(len(found) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= threshold}
        inside = defaultdict(int)
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i:i + k]] = max(inside[p[i:i + k]], a)
        ranked = []
        for p, a in frequent.items():
            if 100 * inside[p] < 50 * a:
                score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def invented(seed):
    rng = random.Random(seed)
    vocabulary = [*"abcdefgh", "É", "é", "New", "new", "york", "🙂", "(x)"]
    texts = ["".join(rng.choice(vocabulary) + rng.choice([" "] * 12 + ["  ", "\t", ". ", "\n", ", ", "."]) for _ in range(rng.randint(0, 80)))
             for _ in range(120)]
    odd = [(None, "en"), ("", "en"), ("new york " * 3000, "en"), ("lone", "xx"), ("\x00 \x00 " * 20, None)]
    return [(text, rng.choice(["en", "en", "fr", None])) for text in texts] + odd + odd


@pytest.mark.parametrize("seed, longest, top, small", [(1, 3, 2000, False), (2, 4, 25, True)])
def test_phrases_match_plain_counting(spark, monkeypatch, seed, longest, top, small):
    if small:
        monkeypatch.setattr(collocations, "PHRASES_PER_PARTITION", 3000)
        monkeypatch.setattr(collocations, "HELD_PHRASES", 500)
        monkeypatch.setattr(collocations, "SLACK", 1)
    rows = invented(seed)
    docs = spark.createDataFrame([(i, text, lang, 0, "") for i, (text, lang) in enumerate(rows)], SCHEMA).repartition(4)
    found = collocations.mine_collocations(docs, longest=longest, top=top).collect()
    assert sorted(map(tuple, found)) == expected(rows, longest, 10, top)


def test_merged_summaries_lose_nothing_frequent():
    rng = np.random.default_rng(4)
    for threshold in (5, 20):
        values = np.concatenate([rng.integers(0, 5000, 4000), np.repeat(rng.integers(0, 5000, 30), threshold)]).astype(np.uint32)
        rng.shuffle(values)
        summary = collocations.Summary(len(values) // threshold + 1)
        for part in np.array_split(values, 40):
            keys, counts = np.unique(part, return_counts=True)
            summary.add(keys, counts)
        survivors = set(summary.survivors(threshold).tolist())
        assert summary.missed < threshold and len(summary.keys) <= summary.capacity
        assert {v for v, n in Counter(values.tolist()).items() if n >= threshold} <= survivors


def test_products_beyond_64_bits_are_exact(spark):
    a, left, right = 3 * 10**12 + 7, 4 * 10**12 + 1, 5 * 10**12 + 3
    counts = spark.createDataFrame([("en", 2, "x y", a), ("en", 1, "x", left), ("en", 1, "y", right)], "lang string, size int, phrase string, n long")
    candidates = counts.where("size = 2").selectExpr("*", "split(phrase, ' ') as words")
    (row,) = collocations.scored(candidates, counts).collect()
    assert row["score"] == 10**6 * a * a // (left * right)


def test_an_empty_table_gives_no_rows(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
