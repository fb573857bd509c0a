"""The whole corpus pipeline over small, made-up documents."""

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def run(spark, folder, docs, labels):
    rows = [(i, text, "en", source, len(text or "")) for i, text, source in docs]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, folder).collect()


def test_each_stage_takes_effect(spark, scratch_dir):
    pick = random.Random(8)
    words = ["".join(pick.choice("aeioumnrst") for _ in range(6)) for _ in range(400)]
    line = lambda n: " ".join(pick.choice(words) for _ in range(n))
    passage = "\n".join(line(9) for _ in range(3))
    docs, labels, poor = [], [], set()
    for i in range(400):
        text = line(60)
        if i % 5 == 0:
            text += " vilest vilest"  # stands for an insult; made up for the test
            poor.add(i)
        docs.append((i, text, f"s{i % 3}"))
        if i < 300:
            labels.append((i, 1, int(i in poor)))
    docs += [(400 + i, f"{line(30)}\n{passage}\n{line(30)}", "s0") for i in range(4)]
    copied = docs[1][1]
    docs += [(500, copied, "s1"), (501, copied + " added", "s1"), (502, copied.upper(), "s2"), (503, None, None), (504, "", "s1")]

    rows = run(spark, scratch_dir, docs, labels)
    kept = {r["doc_id"]: r["decoded_text"] for r in rows}
    assert all(r["n_tokens"] == len(r["token_ids"]) for r in rows)
    assert len(poor & set(kept)) <= 0.1 * len(poor)
    assert not {500, 501, 502} & set(kept)
    assert sum(passage in text for text in kept.values()) <= 1
    given = {i: text or "" for i, text, _ in docs}
    assert all(text == given[i] for i, text in kept.items() if i < 400)
    assert len([i for i in kept if i < 400 and i not in poor]) >= 0.6 * 320
    assert max(sum(r["doc_id"] == i for r in rows) for i in kept) <= 2


def test_no_documents(spark, scratch_dir):
    assert run(spark, scratch_dir, [], []) == []
