"""Classifiers by held-out accuracy; near duplicates and neighbours against brute force."""

import numpy as np

from corpus_pipeline import keep_known_languages, keep_one_of_each
from cellwatch.llm.components import connected_components
from cellwatch.llm.language import UNKNOWN, fit_languages, held_out
from cellwatch.llm.near_duplicates import link_counts, near_duplicates, shingles
from cellwatch.llm.neighbours import nearest_neighbours
from cellwatch.llm.quality import fit_quality

from .rows import ODD_TEXTS, documents, words


def test_quality_of_held_out_texts(spark):
    junk = lambda k: " ".join([words(k, 1)] * 60)
    texts = [words(k, 60) if k % 3 else junk(k) for k in range(300)] + ODD_TEXTS
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(200)] + [(900, 1), (201, None)], "doc_id bigint, quality int")
    model = fit_quality(docs, labels)
    rows = {r["doc_id"]: r["s"] for r in docs.select("doc_id", model.score("text").alias("s")).collect()}
    assert all(0 <= s <= 1 for s in rows.values()) and len(rows) == len(texts)
    assert np.mean([(rows[k] >= 0.3) == (k % 3 > 0) for k in range(200, 300)]) > 0.97
    assert fit_quality(docs, labels.limit(0)).vote(["any"]).tolist() == [0.5]


def test_language_of_held_out_texts(spark):
    langs = ["en" if k % 2 else "xx" for k in range(300)]
    rows = [(k, words(k, 30, lang), lang if k < 200 else None) for k, lang in enumerate(langs)] + [(999, None, "en"), (998, "12 !", "en")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = fit_languages(docs)
    found = {r["doc_id"]: r["p"] for r in docs.select("doc_id", model.predict("text").alias("p")).collect()}
    assert [found[k]["language"] for k in range(200, 300)] == langs[200:]
    assert all(found[k]["accepted"] for k in range(200, 300))
    assert found[999]["language"] == found[998]["language"] == UNKNOWN and not found[999]["accepted"]
    assert fit_languages(docs.limit(0)).identify("text") == (UNKNOWN, 0.0, True)


def test_documents_stay_if_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12 !", None), (3, None, None)], "doc_id bigint, text string, lang string")
    assert [r["doc_id"] for r in keep_known_languages(spark, docs, "").collect()] == [1]


def test_texts_in_an_unlearnt_language_are_rejected(spark):
    rows = [(k, words(k, 60, "en"), "en") for k in range(900)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    kept = [model.identify(words(k, 60, "en"))[2] for k in range(1000, 1400)]
    assert np.mean(kept) > 0.99
    near = str.maketrans("etaoinshr", "teoanihsr")  # the same letters and one more word pattern: another language
    other = [" ".join(w.translate(near) + "ee" for w in words(k, 60, "en").split()) for k in range(1000, 1200)]
    assert not any(model.identify(t)[2] for t in other)
    assert not any(model.identify(words(k, 60, "xx"))[2] for k in range(200))


def test_rare_languages_are_learnt(spark):
    rows = [(k, words(k, 20, "en"), "en") for k in range(2000)] + [(k, words(k, 20, "xx"), f"x{k}") for k in range(3000, 3030)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    labelled = {r["lang"] for r in docs.where(~held_out()).select("lang").distinct().collect()}
    assert len(labelled) > 10 and set(fit_languages(docs, max_texts=50).languages) == labelled


def test_probabilities_of_a_model_sum_to_one(spark):
    docs = spark.createDataFrame([(k, words(k, 30), "en") for k in range(60)], "doc_id bigint, text string, lang string")
    model = fit_languages(docs)
    context = model.keys[4][5] >> np.uint64(16) << np.uint64(16)
    letters = model.keys[1]
    assert abs(np.exp2(model._log_probability(context | letters, 4)).sum() - 1) < 1e-3


def grams(text):
    w = (text or "").split()
    return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = np.random.default_rng(0), list(ODD_TEXTS)
    for k in range(12):
        base = words(100 + k, 120).split()
        for _ in range(8):
            copy = list(base)
            for at in rng.integers(0, 120, size=rng.integers(0, 5)):
                copy[at] = "edit" + str(rng.integers(1000))
            texts.append(" ".join(copy))
    sets, parent = [grams(t) for t in texts], list(range(len(texts)))

    def top(x):
        return x if parent[x] == x else top(parent[x])

    for i, a in enumerate(sets):
        for j in range(i):
            if a == sets[j] or a and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                low, high = sorted((top(i), top(j)))
                parent[high] = low
    rows = near_duplicates(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == {k: top(k) for k in range(len(texts))}
    distinct = set(map(frozenset, sets))
    assert {r["doc_id"]: r["n_links"] for r in rows} == {
        k: sum(len(a & b) >= 0.8 * len(a | b) for b in distinct if a and b != a) for k, a in enumerate(sets)}
    assert near_duplicates(documents(spark, [])).count() == 0


def test_one_row_of_each_text_stays(spark):
    a, b, c = (words(k, 40) for k in (21, 22, 23))
    docs = spark.createDataFrame([(1, a), (1, a), (2, b), (3, b), (3, c), (4, a)], "doc_id bigint, text string")
    assert sorted(map(tuple, keep_one_of_each(spark, docs, "").collect())) == sorted([(1, a), (2, b), (3, c)])


def test_every_link_of_a_large_class_is_counted(spark):
    base = words(3, 400).split()
    texts = [" ".join([*base[:9 * k], f"edit{k}", *base[9 * k + 1:]]) for k in range(40)]
    assert {r["n_links"] for r in near_duplicates(documents(spark, texts)).collect()} == {39}
    classes = spark.createDataFrame([(k, 0) for k in range(40)] + [(50, 50), (51, 50)], "node bigint, component bigint")
    runs = [(k, bytearray(shingles(t).tobytes())) for k, t in [*enumerate(texts), (50, texts[0]), (51, words(4, 90))]]
    found = link_counts(classes, spark.createDataFrame(runs, "doc_id bigint, runs binary"), 0.8, block=7).collect()
    assert {r["node"]: r["n_links"] for r in found} == {k: 39 for k in range(40)} | {50: 0, 51: 0}


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 199)]
    rows = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).distinct().collect()
    assert {r["node"]: r["component"] for r in rows} == (
        {k: 0 for k in range(21)} | {k: 100 for k in range(100, 140)} | {199: 199, 200: 199})


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 16)).astype(np.float32)
    vectors[100:300] = vectors[0]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(1000, None), (1050, [0.0] * 16), (1100, [float("nan")] * 16), (1150, [None] * 16), (1200, [1.0]), (1250, [])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = {}
    for r in nearest_neighbours(table).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = []
    for q in range(0, 600, 50):
        cosine = (unit @ unit[q]).round(12)
        best = [k for k in np.lexsort((np.arange(600), -cosine)) if k != q][:5]
        assert len(found[q]) == 5 and all(abs(unit[v] @ unit[q] - s) < 1e-9 for v, s in found[q])
        hits.append(len(set(best) & {v for v, _ in found[q]}) / 5)
    assert set(found) == set(range(0, 600, 50)) and np.mean(hits) >= 0.9
    assert [v for v, _ in found[0]] == [100, 101, 102, 103, 104]
    assert nearest_neighbours(table.limit(0)).count() == 0
    assert nearest_neighbours(table.where("vec_id in (0, 1)")).count() == 1
