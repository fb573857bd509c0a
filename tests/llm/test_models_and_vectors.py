"""The quality classifier on held-out rows, and embedding links against all pairs."""

import random

import numpy as np

from faretrail.llm.cotraining import quality_scores
from faretrail.llm.vector_graphs import connecting_links, link_vectors


def test_classifier_rejects_poor_documents_and_keeps_good_ones(spark):
    pick = random.Random(3)
    words = ["".join(pick.choice("aeioumnrst") for _ in range(5)) for _ in range(300)]
    docs, labels, poor = [], [], set()
    for i in range(600):
        text = [pick.choice(words) for _ in range(40)]
        toxic = i % 6 == 0
        if toxic:
            text[pick.randrange(40)] = "vilest"  # stands for an insult; made up for the test
            poor.add(i)
        docs.append((i, " ".join(text), "en", f"s{i % 3}", 0.5, i % 7))
        if i < 450:
            labels.append((i, 1, int(toxic)))
    docs.append((600, None, None, None, None, None))
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, score double, id int")
    scored = quality_scores(frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    held = {r["doc_id"]: r["keep"] for r in scored if 450 <= r["doc_id"] < 600}
    right = sum(keep == (i not in poor) for i, keep in held.items())
    assert len(scored) == 601 and right >= 0.9 * len(held)
    nothing = quality_scores(frame, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert nothing.filter("NOT keep").count() == 0
    assert quality_scores(frame.limit(0), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).count() == 0


def test_vector_links_equal_all_pairs(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(150, 16))
    vectors = np.concatenate([centres + draw.normal(size=centres.shape) * spread for spread in (0, 0.05, 0.3, 0.4)])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [1.0] * 15 + [None]), (904, [float("nan")] * 16), (905, [1.0, 2.0])]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    got = {r["vec_id"]: r for r in link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    found = sum(got[i]["n_links"] for i in range(len(rows)))
    assert 0.97 * near.sum() <= found <= near.sum()
    assert all(got[i]["n_links"] <= near[i].sum() for i in range(len(rows)))
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i for i, _ in odd)


def test_equal_vectors_are_counted_and_share_a_component(spark):
    rows = [(i, [1.0, 0.0, 0.0]) for i in range(5, 45)] + [(3, [0.95, 0.31, 0.0]), (50, [0.0, 0.0, 1.0]), (50, [0.0, 0.0, 1.0])]
    got = {r["vec_id"]: tuple(r)[1:] for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got[3] == (40, 3, True)
    assert all(got[i] == (40, 3, False) for i in range(5, 45))
    assert got[50] == (0, 50, True)


def test_connecting_links_keep_the_groups():
    draw = np.random.default_rng(5)
    a, b = draw.integers(0, 400, 300) * 7, draw.integers(0, 400, 300) * 7

    def groups(pairs):
        of = {x: x for x in {*a.tolist(), *b.tolist()}}
        for x, y in pairs:
            low, high = sorted((of[x], of[y]))
            of = {k: low if v == high else v for k, v in of.items()}
        return of

    src, dst = connecting_links(a, b)
    assert len(src) < len(a) and groups(zip(src.tolist(), dst.tolist())) == groups(zip(a.tolist(), b.tolist()))


def test_no_vectors(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0
