"""Every stage of the corpus pipeline on small made-up documents, and all of them in a row."""

import random

import corpus_pipeline
import pytest

from posada.llm import language, sampling

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"aa": "ka lo mi ne ru ta so vi".split(), "bb": "sch ung ver ich zt ost erb".split()}


def prose(rng, lang="aa", n=120):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """80 clean documents (0 to 79), a few that some stage removes, and a folder with a benchmark."""
    rng = random.Random(12)
    rows = [(i, prose(rng, lang), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    item = prose(rng, n=30)
    near = rows[4][1].split()
    near[60] = "other"
    passage = "\n".join(prose(rng, n=6) for _ in range(4))
    rows += [(100, None, "aa"), (101, "", None), (102, "Это предложение написано на другом языке", None),
             (103, " ".join(near), "aa"), (104, f"{prose(rng)} {item} {prose(rng)}", "aa"),
             (105, f"{prose(rng)}\n{passage}", "aa"), (106, f"{passage}\n{prose(rng)}", "aa")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, text, lang, "made up", len(text or "")) for i, text, lang in rows], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs, folder


@pytest.mark.parametrize(("name", "removed"), [
    ("language", {100, 101, 102}), ("repeated passages", set()), ("similar documents", {103}), ("benchmark leaks", {104})])
def test_a_stage_removes_what_it_is_for(spark, corpus, name, removed):
    docs, folder = corpus
    kept = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert kept.columns == docs.columns
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    after = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert set(before) - set(after) == removed
    assert {i for i, text in after.items() if text != before[i]} == ({106} if name == "repeated passages" else set())


def test_languages_are_learnt_from_all_documents(spark):
    """Texts in a script that only documents outside a training sample have are kept."""
    size, rng = language.SAMPLE_PER_LANGUAGE * 5 // 4, random.Random(13)
    ids = spark.range(size).selectExpr("id AS doc_id", "'aa' AS lang")
    drawn = {r["doc_id"] for r in sampling.bounded_sample(ids, "lang", language.SAMPLE_PER_LANGUAGE).collect()}
    assert 0 < len(drawn) < size
    other = str.maketrans("aeioklmnrstuv", "аеиоклмнрстув")
    texts = [prose(rng, n=20) if i in drawn else prose(rng, n=20).translate(other) for i in range(size)]
    docs = spark.createDataFrame([(i, text, "aa", "made up", len(text)) for i, text in enumerate(texts)], SCHEMA)
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == size


def test_all_stages_in_a_row(spark, corpus):
    docs, folder = corpus
    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == {*range(80), 105, 106}


def test_a_stage_accepts_an_empty_table(spark, corpus):
    docs, folder = corpus
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
