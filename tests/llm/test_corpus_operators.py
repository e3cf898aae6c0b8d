"""Corpus operators against brute force, on rows made up for the test, odd ones among them."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens.llm import decontamination, labelled, licences, packing, quality, repeats, similar, toxicity, webtext
from claimlens.llm.nearest import nearest
from claimlens.llm.preferences import format_preferences
from claimlens.llm.storage import likely
from claimlens.operators.components import connected_components

DOCS = "doc_id long, text string, leaks int, score string"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, nothing, and one very long text."""
    rng = random.Random(3)
    base = [words(rng, n) for n in (3, 4, 5, 40, 300, 300, 9000)]
    near = base[4].split()
    near[50] = "changed"
    passage = words(rng, 120)
    more = [" ".join(near), base[4], base[4].upper(), words(rng, 30) + " " + passage + " " + words(rng, 40), passage + " é" + words(rng, 200), "é" * 700, None, "", "  \n ", base[0], "a" * 900]
    return list(enumerate(base + more))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in texts], DOCS)


def test_nearest(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(400, 16)) * rng.uniform(0.5, 2, (400, 1)))]
    vectors += [(400, vectors[0][1]), (401, None), (402, [0.0] * 16), (403, [float("nan")] * 16), (404, [1.0]), (None, [1.0] * 16)]
    items = spark.createDataFrame(vectors, "id long, vector array<double>")
    found = nearest(items.where("id % 20 = 0"), items, k=5, probes=32).toPandas()
    good = {i: np.array(v) for i, v in vectors[:401]}
    hits = 0
    for query in range(0, 401, 20):
        best = sorted((-float(good[query] @ v), i) for i, v in good.items() if i != query)[:5]
        rows = found[found["query_id"] == query].sort_values("rank")
        assert rows["rank"].tolist() == [1, 2, 3, 4, 5]
        assert rows["score"].tolist() == pytest.approx([good[query] @ good[i] for i in rows["id"]])
        hits += len({i for _, i in best} & set(rows["id"]))
    assert hits >= 0.9 * 21 * 5
    assert nearest(items.limit(0), items.limit(0)).count() == 0


@pytest.mark.parametrize(("count", "longest", "least"), [(21, 1, 1.0), (2000, 100, 0.95)])
def test_nearest_of_few_and_of_unequal_vectors(spark, count, longest, least):
    x = np.random.default_rng(2).normal(size=(count, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[0] *= longest
    items = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, vector array<double>")
    found = nearest(items.where("id % 20 = 1"), items).groupBy("query_id").agg(F.collect_set("id").alias("ids")).collect()
    products = x @ x.T
    np.fill_diagonal(products, -np.inf)
    assert len(found) == len(range(1, count, 20)) and all(len(r["ids"]) == 20 for r in found)
    assert np.mean([len(set(np.argsort(-products[r["query_id"]])[:20].tolist()) & set(r["ids"])) / 20 for r in found]) >= least


def test_nearest_looks_further_when_buckets_give_too_few(spark):
    x = np.random.default_rng(2).normal(size=(400, 64)) * 0.01 + np.eye(64)[0]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    items = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, vector array<double>")
    query = spark.createDataFrame([(1000, (-x[0]).tolist())], "id long, vector array<double>")
    found = [r["id"] for r in nearest(query, items).orderBy("rank").collect()]
    assert found == np.argsort(x @ x[0])[:20].tolist()


def test_similar_groups(docs, texts):
    sets = {}
    for i, text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = set(zip(*(w[k:] for k in range(5)), strict=False)) if len(w) >= 5 else {tuple(w)} - {()}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                group = {k: group[i] if g == group[j] else g for k, g in group.items()}
    smallest = {i: min(k for k in group if group[k] == group[i]) for i in group}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar.similar_groups(docs).collect()}
    assert found == {i: (len(sets[i]), smallest[i]) for i in sets}
    assert similar.similar_groups(docs.limit(0)).count() == 0


def test_large_canopies_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar, "CANOPY_ROWS", 3)
    rng = random.Random(5)
    base = words(rng, 200).split()
    rows = [(i, " ".join([*base[:i * 9], f"w{i}", *base[i * 9 + 1 :]])) for i in range(20)]
    found = similar.similar_groups(spark.createDataFrame([*rows, (None, "no id")], "doc_id long, text string")).collect()
    assert Counter(r["component_id"] for r in found) == {0: 20, None: 1}


def test_components_of_a_chain(spark):
    edges = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r["node"], r["component"]) for r in connected_components(edges).collect()} == {(i, 1) for i in range(1, 41)}


def test_no_wanted_row_is_lost(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "n")
    found = {r["n"] for r in likely(rows, "n", rows.where("n % 7 = 0")).collect()}
    assert set(range(0, 20_000, 7)) <= found and len(found) < 3_000


@pytest.mark.parametrize("length", [400, 240, 70])
def test_repeated_strings(docs, texts, length):
    counts = Counter(t.encode()[i : i + length] for _, t in texts if t for i in range(len(t.encode()) - length + 1))
    wanted = {}
    for _, text in texts:
        raw = (text or "").encode()
        gone = {j for i in range(len(raw) - length + 1) if counts[raw[i : i + length]] > 1 for j in range(i, i + length)}
        if gone:
            wanted[hashlib.md5(raw).digest()] = bytes(b for j, b in enumerate(raw) if j not in gone)
    found = {bytes(r["key"]): bytes(r["kept"]) for r in repeats.repeated_spans(docs, length).collect()}
    assert found == wanted
    cut = repeats.without_repeats(docs, length)
    assert cut.columns == docs.columns and cut.count() == len(texts)
    assert repeats.repeated_spans(docs.limit(0), length).count() == 0


@pytest.mark.parametrize(("period", "cover"), repeats.COVERS.items())
def test_the_cover_meets_every_distance(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period)) and cover == sorted(cover)


def test_benchmark_leaks(spark, docs, texts):
    item = "Which river runs past the old mill of Brenford? The Tarn."
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (None, "x y z")], "item_id long, text string")
    planted = docs.union(spark.createDataFrame([(100, texts[6][1] + "\n" + item.upper() + " " + texts[5][1], 1, "x"), (101, item[:20], 1, "x")], DOCS))
    found = decontamination.with_leaks(planted, items).where(F.size("leaks") > 0).select("doc_id", "leaks.item_id").collect()
    assert [tuple(r) for r in found] == [(100, [1])]
    assert decontamination.with_leaks(docs, items.limit(0)).count() == len(texts)


def test_a_changed_word_in_a_short_last_sentence_hides_no_leak():
    item = "The old mill of Brenford stands by a river that comes down from the northern hills. Anna rows past it on every Sunday of the summer. Which river is it? The Tarn."
    index = decontamination.ItemIndex([(1, item), (2, "How many legs has a spider that lost one? Seven.")])
    texts = [item.replace("Tarn", "Tern"), item.replace(" The Tarn.", ""), "How many legs has a spider that lost one? 7.", item[:84]]
    assert [[leak["item_id"] for leak in leaks] for leaks in index.leaks(texts)] == [[1], [1], [2], []]
    assert decontamination.question_and_answer(item)[1] == item[item.index("Anna") :]


def test_leaks_do_not_depend_on_the_number_of_indexes(spark, monkeypatch):
    rng = random.Random(6)
    items = [(i, words(rng, 10 + 5 * i) + " common words of all items") for i in range(12)]
    texts = spark.createDataFrame([(i, words(rng, 30) + " " + " ".join(text.split()[: 8 + 4 * i])) for i, text in items], "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")

    def found():
        return {(r["doc_id"], r["item_id"]): r["score"] for r in decontamination.with_leaks(texts, table).select("doc_id", F.inline("leaks")).collect()}

    whole = found()
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 4)
    assert whole and found() == pytest.approx(whole)


def test_licences(spark, docs):
    notice = licences.TEMPLATES["MIT text"].replace("free of charge, ", "")
    rows = docs.union(spark.createDataFrame([(100, "Intro. " + notice + " Outro.", 1, "x")], DOCS))
    found = licences.with_licences(rows, licences.template_table(spark)).select("doc_id", F.inline("licences")).collect()
    assert [(r["doc_id"], r["template"], r["start"], r["end"]) for r in found] == [(100, "MIT text", 7, 7 + len(notice) - 1)]
    assert found[0]["coverage"] > 0.95


def test_licence_spans_count_characters_of_the_text():
    text = "\u0130\u0130\u0130\u0130 \u0130stanbul, gro\u00dfe \u00c4nderung \U0001f600. All rights reserved. end"
    index = licences.TemplateIndex(sorted(licences.TEMPLATES.items()))
    (match,), again, none = index.matches([text, text, ""], 0.8)
    assert text[match["start"] : match["end"]] == "All rights reserved"
    assert again == [match] and none == []


def test_reserved_rights_and_whole_licences():
    index = licences.TemplateIndex(sorted(licences.TEMPLATES.items()))
    names = ["Apache-2.0 text", "GPL-2.0 text", "GPL-3.0 text", "LGPL-3.0 text", "AGPL-3.0 text", "EPL-2.0", "BSL-1.0 text", "Zlib text"]
    found = index.matches([f"Some text. {licences.TEMPLATES[name]}" for name in names], 0.8)
    assert [[m["template"] for m in matches] for matches in found] == [[name] for name in names]
    rng = random.Random(4)
    found = index.matches([f"{words(rng, 5)} All rights reserved. {words(rng, 5)}" for _ in range(50)], 0.8)
    assert [[m["template"] for m in matches] for matches in found] == [["All rights reserved"]] * 50


def test_packing_round_trip(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    pieces = packing.pack_documents(docs, path).toPandas()
    assert all(n & (n - 1) == 0 and n <= 1024 for n in pieces["length"]) and pieces["sequence_id"].is_unique
    for i, text in texts:
        ids = np.frombuffer(b"".join(pieces[pieces["doc_id"] == i].sort_values("start")["ids"]), "<u4")
        assert ids.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_preferences(spark):
    def turn(role, text):
        return {"role": role, "text": text}

    ask, good, bad = turn("user", "Hi?"), turn("assistant", "Hello!"), turn("assistant", None)
    rows = [(1, [ask, good], [ask, bad], 0), (2, [ask, good], [ask, good], 0), (3, None, [ask], 0), (4, [ask, good], [ask], 0)]
    schema = "pair_id long, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>, prompt int"
    found = {r["pair_id"]: r for r in format_preferences(spark.createDataFrame(rows, schema)).collect()}
    assert found[1]["prompt"] == "<|im_start|>user\nHi?<|im_end|>\n" and found[1]["prompt_turns"] == 1
    [span] = found[1]["chosen_spans"]
    assert found[1]["chosen"][span["start"] : span["end"]] == "Hello!<|im_end|>\n"
    assert (found[2]["chosen"], found[2]["rejected"], found[3]["prompt"], found[4]["rejected"]) == ("", "", "", "")


def test_page_texts(spark):
    def page(i, body):
        return i, "https://site.example/p", f"<html><head><title>t</title></head><body><div class=top>All offers</div><article><h1>Title {i}</h1><p>Fish &amp;\n chips<br>now<p>{body}</article><footer>f</footer>", 1

    rows = [page(i, f"text {i}") for i in range(3)] + [(7, None, None, 1), (8, "https://other.example/", "<div class=top>All offers</div><p>x", 1), (8, "https://other.example/", "", 1)]
    found = webtext.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int"))
    assert sorted((r["page_id"], r["text"]) for r in found.collect()) == [*((i, f"Title {i}\nFish & chips now\ntext {i}") for i in range(3)), (7, ""), (8, ""), (8, "All offers\nx")]


def test_recurring_text_of_few_pages_is_no_template(spark):
    def page(i, host, body):
        return i, f"https://{host}.example/{i}", f"<body><div>Site menu</div>{body}</body>"

    rows = [page(i, "copies", f"<div class=nav>{i}</div><div><p>One story</div>") for i in range(3)] + [page(i, "copies", f"<p>Other {i}") for i in range(3, 6)]
    rows += [page(i, "quotes", f"<p>Story {i}" + "<p>A quote" * (i < 13)) for i in range(10, 60)]
    found = {r["page_id"]: r["text"] for r in webtext.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: "One story" for i in range(3)} | {i: f"Other {i}" for i in range(3, 6)} | {i: f"Story {i}" + "\nA quote" * (i < 13) for i in range(10, 60)}


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<html><head><title>t</title><meta charset=utf-8><body><p>Story", "Story"),
        ("<head><title>t</title><article>Story</article>", "Story"),
        ("<head><title>t</title>Story", "Story"),
        ("<body><form><input><nav>n</nav><article>Story</article></form>", "Story"),
        ("<div class='has-sidebar'><p>Story</div><div class=sidebar>s</div>", "Story"),
        ("<div class='layout sidebar'><main>Story<div class=related><article>Other</article></div></main></div>", "Story"),
        ("<div class=widget><article>Story</article><div class=related><article>Other</article></div></div>", "Story"),
        ("<article>Story</article><div class=comments><article>Reply</article></div><aside><article>Other</article></aside>", "Story"),
    ],
)
def test_what_encloses_an_article_does_not_hide_it(html, text):
    assert [block for block, beside, _ in webtext.read_blocks(html) if not beside] == [text]


@pytest.mark.parametrize(("label", "least"), [("quality", 0.95), ("toxic", 0.85)])
def test_held_out_accuracy(spark, label, least):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents, labels = spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet")
    rows = labelled.labelled_sample(documents, labels, label, 3000)
    model = quality.fit_quality(rows) if label == "quality" else toxicity.fit_toxicity(rows)
    held = labels.where(labelled.held_out() & F.col(label).isNotNull())
    scored = model.score(documents.select("doc_id", "text")).select("doc_id", "score").join(held, "doc_id")
    right = (F.col("score") >= 0.5).cast("int") == F.col(label)
    assert scored.agg(F.avg(right.cast("double"))).first()[0] > least


def test_models_without_labels(spark, docs, texts):
    none = spark.createDataFrame([], "doc_id long, text string, label double")
    for model in (quality.fit_quality(none), toxicity.fit_toxicity(none)):
        assert model.score(docs.select("doc_id", "text")).where("score between 0 and 1").count() == len(texts)
