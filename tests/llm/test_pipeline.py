"""The chained corpus jobs on a small corpus made up for the test."""

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars int, score string, label int"


def prose(rng, n):
    return " ".join("".join(rng.choices("aeinorst", k=rng.randint(3, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """The folder of the tables; documents have columns beyond the usual, and odd rows."""
    rng, folder = random.Random(9), str(tmp_path_factory.mktemp("corpus"))
    item, passage = "Which river runs past the old mill of Brenford? The Tarn, since 1820.", prose(rng, 52)
    texts = [prose(rng, 200) for _ in range(40)]
    texts[1] = texts[0]
    texts[2] = " ".join([*texts[0].split()[:-1], "changed"])
    texts[3:5] = [f"{prose(rng, 60)} {passage} {prose(rng, 60)}" for _ in range(2)]
    texts[5] = f"{prose(rng, 90)} {item} {prose(rng, 90)}"
    texts += [None, "", " \n", "x" * 200_000]
    rows = [(i, t, "en", "web", len(t or ""), "s", 0) for i, t in enumerate(texts)]
    rows += [rows[7], (None, prose(rng, 100), None, None, None, None, None)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 3 and 1, 0) for i in range(0, 40)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, passage


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:4])
def test_stages_keep_columns_and_take_odd_and_empty_tables(spark, corpus, name, stage):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    assert stage(spark, docs, corpus[0]).schema.names == docs.columns, name
    assert stage(spark, docs.limit(0), corpus[0]).count() == 0


def test_what_the_stages_remove(spark, corpus):
    folder, passage = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.keep_one_of_similar(spark, docs, folder).collect()}
    assert {0, 1, 2} & kept == {0} and set(range(3, 40)) | {None} <= kept
    cut = {r["doc_id"]: r for r in corpus_pipeline.remove_repeated_passages(spark, docs.where("doc_id between 3 and 30").distinct(), folder).collect()}
    before = {r["doc_id"]: r["text"] for r in docs.where("doc_id between 3 and 30").collect()}
    assert all(passage[1:-1] not in cut[i]["text"] and cut[i]["n_chars"] == len(cut[i]["text"]) for i in (3, 4))
    assert all(cut[i]["text"] == before[i] for i in range(5, 31))
    clean = {r["doc_id"] for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, folder).collect()}
    assert set(range(40)) - clean == {5}


def test_the_whole_chain(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus[0])
    assert packed.where("length > 1024 or offset <> 0").count() == 0 and packed.count() > 0
