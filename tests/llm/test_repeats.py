"""Digest index and repeated passages on small rows with hand-worked answers."""

import hashlib
import random
import re
import uuid
from collections import defaultdict

from posada.llm import digest_index, repeated_lines
from posada.session import run_folder

SCHEMA = "doc_id long, text string, n_chars long, window string, load string, at int"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, len(t or ""), "clash", "clash", 1) for i, t in rows], SCHEMA)


def index(spark):
    return digest_index.DigestIndex(spark, run_folder(spark, f"index-{uuid.uuid4().hex}"), 4)


def test_one_row_of_each_text_stays(spark):
    rows = [(5, "a  b"), (3, "a\n\tb"), (9, " a b"), (1, None), (2, ""), (7, "rep"), (7, "rep"), (None, "rep"), (8, "a\xa0b")]
    found = digest_index.deduplicate(frame(spark, rows), index(spark)).collect()
    assert len(found) == len(rows)
    kept = sorted((r["doc_id"], r["group_size"]) for r in found if r["kept"])
    assert kept == [(1, 2), (3, 2), (7, 3), (8, 1), (9, 1)]
    assert {r["doc_id"]: r["keep_id"] for r in found} == {5: 3, 3: 3, 9: 9, 1: 1, 2: 1, 7: 7, None: 7, 8: 8}
    assert {r["text_sha256"] for r in found if r["doc_id"] == 5} == {hashlib.sha256(b"a b").hexdigest()}


def test_later_loads_are_compared_with_the_index(spark):
    held = index(spark)
    assert digest_index.deduplicate(frame(spark, [(5, "old"), (6, "other")]), held).where("kept").count() == 2
    again = digest_index.deduplicate(frame(spark, [(1, "old"), (2, "new"), (3, "new")]), held).collect()
    assert {(r["doc_id"], r["keep_id"], r["kept"]) for r in again} == {(1, 5, False), (2, 2, True), (3, 2, False)}
    assert held.read().count() == 3
    plan = frame(spark, [(1, "x")]).selectExpr("text as text_sha256").join(held.read(), "text_sha256", "left_anti")
    assert "SortMergeJoin" in plan._jdf.queryExecution().toString()


def test_a_repeated_load_keeps_the_same_rows(spark):
    rows = frame(spark, [(4, "x"), (2, "x"), (3, "y"), (5, "old"), (None, "z")])
    held = index(spark)
    digest_index.deduplicate(frame(spark, [(1, "old")]), held, "sunday").count()
    # A load that broke off after entering one of its texts.
    entered = spark.createDataFrame([(hashlib.sha256(b"x").hexdigest(), 2, "monday")], "text_sha256 string, keep_id long, load string")
    held.append(entered)
    for _ in range(2):
        found = digest_index.deduplicate(rows, held, "monday").collect()
        assert {(r["doc_id"], r["keep_id"], r["kept"]) for r in found} == {
            (4, 2, False), (2, 2, True), (3, 3, True), (5, 1, False), (None, None, True)}
    assert held.read().count() == 4


def test_copies_match_a_plain_grouping(spark):
    rng = random.Random(3)
    rows = [(i, "".join(rng.choices(["a", "b", " ", "\t", "\n", "\xa0"], k=rng.randint(0, 5)))) for i in range(400)]
    rows.append((400, "long " * 200_000))
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(i)
    expected = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}
    assert {tuple(r) for r in digest_index.deduplicate(frame(spark, rows), index(spark)).collect()} == expected


def test_passages_match_a_reading_line_by_line(spark):
    """Random texts of few different lines, so that windows overlap, touch and repeat in one text."""
    rng = random.Random(6)
    rows = [(i, "\n".join(rng.choices(["a", "b", "c", "d", ""], k=rng.randint(1, 14)))) for i in range(120)]
    rows = [(i, text) for i, text in rows if text not in {other for _, other in rows[:i]}]
    seen, expected = set(), {}
    for i, text in rows:
        lines = text.split("\n")
        covered = set()
        for at in range(len(lines) - 2):
            window = tuple(lines[at:at + 3])
            if any(window) and window in seen:
                covered |= {at, at + 1, at + 2}
            seen.add(window)
        rest = "\n".join(line for k, line in enumerate(lines) if k not in covered)
        if not covered or rest.strip():
            expected[i] = rest
    assert {r["doc_id"]: r["text"] for r in repeated_lines.drop_repeated_passages(frame(spark, rows)).collect()} == expected


def test_a_text_of_very_many_repeated_lines(spark):
    lines = [f"line {k}" for k in range(60_000)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(["first", *lines[:30_000], "between", *lines[30_000:], "last"]))]
    found = {r["doc_id"]: r["text"] for r in repeated_lines.drop_repeated_passages(frame(spark, rows)).collect()}
    assert found == {1: rows[0][1], 2: "first\nbetween\nlast"}


def test_later_passages_go_and_the_first_stays(spark):
    rows = [(1, "a\nb\nc\nd\nonly one"), (2, "x\na\nb \nc\nd\ny"), (3, "a\nb\nz"), (4, "p\nq\nr\np\nq\nr"), (5, "a\nb\nc"),
            (6, None), (7, ""), (8, "b\nc"), (9, "t\nu\nv"), (9, "t\nu\nv"), (None, "b\nc\nd\nno id"), (10, "\n\n\n\n"), (11, "\n\n\n\n")]
    found = repeated_lines.drop_repeated_passages(frame(spark, rows))
    assert found.columns == frame(spark, []).columns
    texts = sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=str)
    assert texts == sorted([(1, rows[0][1]), (2, "x\ny"), (3, rows[2][1]), (4, "p\nq\nr"), (6, None), (7, ""), (8, "b\nc"),
                            (9, "t\nu\nv"), (9, "t\nu\nv"), (None, "no id"), (10, "\n\n\n\n"), (11, "\n\n\n\n")], key=str)
    assert {r["doc_id"]: r["n_chars"] for r in found.collect()}[2] == 3


def test_an_empty_table_gives_no_rows(spark):
    assert digest_index.deduplicate(frame(spark, []), index(spark)).count() == 0
    assert repeated_lines.drop_repeated_passages(frame(spark, [])).count() == 0
