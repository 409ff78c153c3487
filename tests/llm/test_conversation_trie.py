"""Prefix nodes of conversations against a plain enumeration of all openings. All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from posada.llm import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, path string"


def expected(conversations):
    members, following = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                following[turns[:depth - 1]].add(turns[:depth])
    leaves, saved, rows = {}, {}, set()
    for opening in sorted(members, key=len, reverse=True):
        words = len(opening[-1][1].split()) if opening else 0
        leaves[opening] = sum(leaves[x] for x in following[opening]) or 1
        saved[opening] = (len(members[opening]) - 1) * words + sum(saved[x] for x in following[opening])
        ends = ",".join(str(c) for c in sorted(members[opening]) if len(conversations[c]) == len(opening))
        rows.add((min(members[opening]), len(opening), min(members[opening[:-1]]) if opening else None, len(members[opening]),
                  len(following[opening]), leaves[opening], saved[opening], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def invented(seed):
    """Conversations that branch off one another, some equal, one without turns and one long."""
    rng, made = random.Random(seed), {0: (), 9: (("user", "hi there"),) * 70}
    for conv_id in range(10, 150):
        start = made[rng.choice(list(made))]
        more = [(rng.choice(["user", ""]), rng.choice(["yes", "no", "", "two words"])) for _ in range(rng.randint(0, 5))]
        made[conv_id] = start[:rng.randint(0, len(start))] + tuple(more)
    return made


@pytest.mark.parametrize("seed, held", [(1, 400_000), (2, 40)])
def test_nodes_match_all_openings(spark, monkeypatch, seed, held):
    monkeypatch.setattr(conversation_trie, "HELD_TURNS", held)
    made = invented(seed)
    rows = [(c, k, role or None, text or None, "extra") for c, turns in made.items() for k, (role, text) in enumerate(turns)]
    random.Random(3).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", "extra")], SCHEMA).repartition(3)
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    found = [tuple(r) for r in conversation_trie.prefix_nodes(turns, ids).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(made)


def test_turn_order_with_nulls_and_repeats(spark):
    rows = [(1, None, "user", "first", ""), (1, 5, "user", "last", ""), (1, 2, "user", "same", ""), (1, 2, "user", "same", ""), (2, 0, "user", "first", "")]
    found = {(r["conv_id"], r["depth"]): r for r in conversation_trie.prefix_nodes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {(1, depth) for depth in range(5)}
    assert found[1, 1]["n_convs"] == 2 and found[1, 0]["saved_tokens"] == 1


def test_two_fattest_numbers():
    for low in range(40):
        for high in range(low + 1, 41):
            assert conversation_trie.two_fattest(low, high) == max(range(low + 1, high + 1), key=lambda f: f & -f)


def test_an_empty_table_has_no_nodes(spark):
    assert conversation_trie.prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0
