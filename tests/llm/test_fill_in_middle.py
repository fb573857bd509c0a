"""Fill-in-the-middle examples against cuts made directly on strings, and restored texts."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from faretrail.llm.fill_in_middle import LONGEST, SHORTEST, ChunkCache, byte_place, chunk_ends, fill_in_middle, restore_text, split_text


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or three % 100 >= 90:
        return n, "plain", None, None, text
    low, high = sorted((one % (n + 1), two % (n + 1)))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if four % 100 < 20:
        return n, "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_cuts_on_strings_and_restore(spark):
    pick = random.Random(5)
    shared = "".join(pick.choice("añ日𝄞 <>PSM\n") for _ in range(5000))
    texts = [None, "", "x", "<", "é", "<P>", "a<M", "日" * 3000, "a" * (3 * LONGEST + 7), shared * 40]
    texts += [shared[pick.randrange(3000) :][: pick.choice([3, 900, 4000])] + "<<S" * pick.randrange(2) for _ in range(120)]
    texts += ["b" * at + "<S>" + "b" * 700 for at in range(SHORTEST - 3, SHORTEST + 2)] + ["b" * (LONGEST - 1) + "<S>", "b" * (LONGEST - 2) + "<S>"]
    rows = [(i, t, "n", "f") for i, t in enumerate(texts)] + [(None, "no id", "n", "f"), (3, "same id", "n", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string, form string")
    made = fill_in_middle(docs).withColumn("restored", restore_text(F.col("output"), F.col("form")))
    key = lambda row: tuple(map(str, row))
    got = sorted((tuple(r) for r in made.collect()), key=key)
    assert got == sorted(((i, *expected(i, t), t or "") for i, t, *_ in rows), key=key)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_chunks_depend_on_content_and_are_summarised_once():
    pick = random.Random(6)
    shared = bytes(pick.randrange(256) for _ in range(30_000))
    cut = lambda raw: split_text(raw, chunk_ends(np.frombuffer(raw, dtype=np.uint8)))
    one, two = cut(shared), cut(b"something else before" + shared)
    assert b"".join(one) == shared and len(one) > 5 and len(set(one) & set(two)) >= len(one) - 2
    cache = ChunkCache(max_bytes=50_000)
    first = [cache.summary(chunk) for chunk in one]
    assert all(cache.summary(chunk) is known for chunk, known in zip(one, first))
    text = "aé日𝄞" * 2000
    chunks = cut(text.encode())
    summaries = [cache.summary(chunk) for chunk in chunks]
    assert all(byte_place(chunks, summaries, at) == len(text[:at].encode()) for at in (0, 1, 255, 4001, 8000))


def test_markers_that_could_run_into_each_other_are_refused(spark):
    with pytest.raises(ValueError):
        fill_in_middle(spark.createDataFrame([(1, "a")], "doc_id long, text string"), markers=("<P>", ">S<", "<M>"))
