"""Near-duplicate groups within one large family of texts whose similarities lie around the threshold."""

import random

import pytest

from faretrail.llm.jaccard_join import near_duplicate_groups


@pytest.mark.parametrize("region_docs", [2000, 30])
def test_a_large_family_groups_as_all_pairs_do(spark, region_docs):
    pick = random.Random(8)
    base = [f"w{i}" for i in range(200)]
    texts = []
    for i in range(240):
        words = list(base)
        for _ in range(pick.choice((1, 2, 4, 5, 7))):
            words[pick.randrange(len(words))] = f"x{pick.randrange(10**9)}"
        texts.append(" ".join(words))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    assert 1 < len(set(component)) < len(texts)
    got = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), region_docs=region_docs)
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == dict(enumerate(component))


def test_repeated_ids_are_linked_and_empty_tables_stay_empty(spark):
    a, b, c = (" ".join(f"{k}{i}" for i in range(30)) for k in "abc")
    rows = [(1, a), (5, a), (5, b), (4, b), (7, c), (None, c), (None, None), (9, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(docs).collect())
    assert [g for g in got if g[0]] == [(1, 26, 1), (4, 26, 1), (5, 26, 1), (5, 26, 1), (7, 26, 7), (9, 0, 9)] and len(got) == 8
    assert near_duplicate_groups(docs.limit(0)).count() == 0
