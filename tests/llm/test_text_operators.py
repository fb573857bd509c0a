"""Corpus operators against brute-force versions on small, made-up texts."""

import hashlib
import os
import random
import re
import time
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_repeated_lines
from faretrail.llm.byte_pair import SPLIT, BytePairEncoder, encode_documents, read_ranks
from faretrail.llm.jaccard_join import keep_one_per_group, near_duplicate_groups
from faretrail.llm.licenses import PHRASES, scan_licenses
from faretrail.llm.line_runs import remove_repeated_lines
from faretrail.llm.merkle import RUN, changed_sections, fingerprint_edits, with_fingerprint
from faretrail.llm.mixing import mix_sources, mixed_documents
from faretrail.llm.repeated_substrings import _start_prints, remove_repeated_strings
from faretrail.llm.unigram_counts import PieceCounter, count_tokens

SCHEMA = "doc_id long, text string, source string, key string, size long"


def frame(spark, texts):
    """Rows with columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, f"s{i % 4}" if i % 5 else None, "k", 1) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(1)
    words = [a + b for a in ("ka", "lo", "mi", "tu", "É") for b in ("", "n", "ra", "s")]
    rows = []
    for i in range(60):
        rows.append((i, " ".join(pick.choice(words) for _ in range(pick.choice([3, 40, 120])))))
    for i in range(60, 90):
        base = rows[pick.randrange(60)][1].split()
        for _ in range(pick.choice([0, 1, 3])):
            base[pick.randrange(len(base))] = "changed"
        rows.append((i, "  ".join(base).upper() if i % 2 else " ".join(base)))
    return rows + [(90, None), (91, ""), (92, " \n\t "), (93, "one"), (94, "ONE"), (95, "x" * 3000), (96, "long " * 3000)]


def shingles(text):
    words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_groups_equal_all_pairs(spark, texts):
    sets = {i: shingles(t) for i, t in texts}
    group = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    rows = near_duplicate_groups(frame(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(sets[i]), group[i]) for i in sets}
    kept = keep_one_per_group(frame(spark, texts))
    assert {r["doc_id"] for r in kept.collect()} == set(group.values()) and kept.columns[:3] == ["doc_id", "text", "source"]


def test_repeated_strings_equal_brute_force(spark):
    pick = random.Random(4)
    bases = ["".join(pick.choice("abcdef é") for _ in range(1500)) for _ in range(3)]
    rows = [(i, "".join(b[(s := pick.randrange(900)) : s + pick.choice([100, 399, 500])] for b in bases)) for i in range(12)]
    rows += [(100, None), (101, ""), (102, "q" * 400), (103, "ab" * 300), (104, "z" * 399)]
    raw = {i: (t or "").encode() for i, t in rows}
    seen = Counter(b[i : i + 400] for b in raw.values() for i in range(len(b) - 399))
    want = {}
    for doc, b in raw.items():
        gone = {i + j for i in range(len(b) - 399) if seen[b[i : i + 400]] > 1 for j in range(400)}
        kept = bytes(c for i, c in enumerate(b) if i not in gone)
        want[doc] = len(b), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest()
    got = remove_repeated_strings(frame(spark, rows)).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in got} == want


def test_blocks_around_a_shared_passage_are_not_held_together():
    texts = [bytes([65 + i]) * 50 + b"shared " * 60 for i in range(3)]
    batches = [pa.RecordBatch.from_pydict({"core": [1], "full": [i], "n": pa.array([71], pa.int32()), "text": [t]}) for i, t in enumerate(texts)]
    taken = []
    results = _start_prints(400)(taken.append(b) or b for b in batches)
    first = next(results)
    assert len(taken) == 1 and first.num_rows == 71
    second = next(results)
    same = [a == b for a, b in zip(first["print"].to_pylist(), second["print"].to_pylist())]
    assert same == [False] * 50 + [True] * 21


def test_repeated_lines_go_except_for_the_first_copy(spark):
    long, other = "a passage that is long enough to count as one by itself", "another line that is long enough to count by itself"
    rows = [(1, f"{long}\nshort\nown"), (2, f"new\n{long}\nshort"), (3, f"{other}\n{other}"), (4, None), (5, ""), (6, "short\nown")]
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in remove_repeated_lines(frame(spark, rows)).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("new", 2), 3: (other, 1), 4: (None, 0), 5: ("", 0), 6: ("short\nown", 0)}
    twice = frame(spark, rows[:2]).union(frame(spark, rows[:1]))
    assert sorted(r["n_removed"] for r in remove_repeated_lines(twice).collect()) == [0, 0, 2]


def test_repeated_runs_of_short_lines_equal_brute_force(spark):
    pick = random.Random(7)
    menu, verse = [f"dish {i} with rice {i}..."[:20] for i in range(3)], [f"verse line {i}" for i in range(7)]
    rows = [(i, "\n".join([f"own {i}", *menu, f"end {i}", *verse, "", f"{i}"])) for i in range(3)]
    rows += [(i, "\n".join(pick.choice(["", "", "a" * 9, "b" * 17, "c" * 30, "d" * 55]) for _ in range(pick.choice([5, 30])))) for i in range(10, 24)]
    seen, want = set(), {}
    for i, text in rows:
        lines, gone = text.split("\n"), set()
        for start in range(len(lines)):
            runs = [tuple(lines[start:end]) for end in range(start + 1, len(lines) + 1)]
            for run in runs:
                if run in seen and sum(map(len, run)) >= 50:
                    gone.update(range(start, start + len(run)))
            seen.update(runs)
        want[i] = "\n".join(line for at, line in enumerate(lines) if at not in gone), len(gone)
    assert want[1] == ("own 1\nend 1\n1", 11)
    assert {r["doc_id"]: (r["text"], r["n_removed"]) for r in remove_repeated_lines(frame(spark, rows)).collect()} == want


def test_documents_left_without_text_are_dropped(spark):
    text = "a passage that is long enough to count as one by itself\nshort"
    rows = [(1, text), (2, text), (3, f"{text}\n"), (4, f"{text}\nown"), (5, ""), (6, None)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = {r["doc_id"]: r["text"] for r in drop_repeated_lines(spark, docs, "").collect()}
    assert kept == {1: text, 4: "own", 5: "", 6: None}


def alike(a, b):
    runs = [{run for line in text.split("\n") for run in re.findall(RUN, line, re.ASCII)} for text in (a, b)]
    return 1.0 if a == b else 2 * len(runs[0] & runs[1]) / max(1, len(runs[0]) + len(runs[1]))


def test_fingerprints_tell_equal_texts_and_edits(spark, texts):
    rows = {r["doc_id"]: r for r in fingerprint_edits(frame(spark, texts)).collect()}
    order = sorted(texts)
    for (i, text), (_, following) in zip(order, order[1:] + order[:1]):
        text, following = text or "", following or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (rows[i]["n_chars"], rows[i]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert rows[i]["near_next"] == pytest.approx(alike(text, following))
        assert rows[i]["near_edited"] == pytest.approx(alike(text, edited))
        assert (rows[i]["fingerprint"] == rows[i]["edited_fingerprint"]) == (text == edited)
    assert len({r["fingerprint"] for r in rows.values()}) == len({t or "" for _, t in texts})


def test_fingerprints_locate_edits(spark):
    lines = [f"paragraph {i} of the text" for i in range(100)]
    edits = {"same": lines, "changed": lines[:50] + ["other words"] + lines[51:], "inserted": lines[:50] + ["a new line"] + lines[50:], "last": lines[:-1]}
    rows = spark.createDataFrame([(name, "\n".join(lines), "\n".join(edited)) for name, edited in edits.items()], "name string, a string, b string")
    rows = with_fingerprint(with_fingerprint(rows, "a", "fa"), "b", "fb")
    sections = F.size(F.split("fa", r"\|")) - 1
    found = {r["name"]: r for r in rows.select("name", changed_sections(F.col("fa"), F.col("fb")).alias("at"), sections.alias("n")).collect()}
    assert found["same"]["at"] == [] and found["same"]["n"] > 5
    assert 1 <= len(found["changed"]["at"]) <= 2 and 1 <= len(found["inserted"]["at"]) <= 2
    assert 0 < found["inserted"]["at"][0] < found["inserted"]["n"] - 1
    assert all(at >= found["last"]["n"] - 2 for at in found["last"]["at"])


def test_each_source_comes_within_a_document_of_its_target(spark):
    pick = random.Random(6)
    rows = [(i, "word " * pick.randrange(1, 50), pick.choice("aaaaabbc"), "k", 1) for i in range(600)]
    source = {r[0]: r[2] for r in rows}
    taken, target = Counter(), {}
    for r in mix_sources(spark.createDataFrame(rows, SCHEMA)).collect():
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    assert len(target) == 3 and all(abs(taken[s] - target[s]) <= 50 for s in target)


def test_mix_meets_its_targets(spark, texts):
    docs = frame(spark, texts)
    rows = mix_sources(docs).collect()
    assert len(rows) == len(texts) and all(r["taken"] <= 2 * r["size"] for r in rows)
    assert sum({r["source_size"]: r["target"] for r in rows}.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    again = {(r["doc_id"], r["taken"]) for r in mix_sources(docs.repartition(3)).collect()}
    assert again == {(r["doc_id"], r["taken"]) for r in rows}
    assert mixed_documents(docs).count() == sum(r["copies"] for r in rows)
    assert mix_sources(docs.limit(0)).count() == 0


def test_licence_phrases_and_labels(spark):
    rows = [(1, "CC BY cc-by 4.0, all rights reserved"), (2, None), (3, "GNU General Public License, version 3"), (4, "cc_by"), (5, "Écc by")]
    got = {r["doc_id"]: tuple(r)[1:7] for r in scan_licenses(frame(spark, rows)).collect()}
    assert got[1] == (9, 3, 0, 6, "cc-by,reserved", "cc-by,cc-by-4.0,reserved")
    assert got[2] == (0, 0, None, None, "", "")
    assert got[3][:5] == (6, 1, 1, 1, "gpl") and "gpl-3.0" in got[3][5]
    assert got[4][1] == 1 and got[5][1] == 0


def test_licence_phrases_equal_brute_force(spark):
    pick = random.Random(8)
    parts = ["CC", "by", "cc by", "general public license", "All rights", "reserved", "all rights reserved", "É", "x", "GNU"]
    rows = [(i, pick.choice([" ", "-", ", "]).join(pick.choice(parts) for _ in range(pick.choice([1, 5, 60])))) for i in range(80)]
    rows.append((99, "all rights reserved. " * 50_000))
    got = {r["doc_id"]: tuple(r)[1:6] for r in scan_licenses(frame(spark, rows)).collect()}
    for i, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [
            (at, label)
            for phrase, label in PHRASES.items()
            for at in range(len(words))
            if words[at] == phrase.split()[0] and words[at : at + len(phrase.split())] == phrase.split()
        ]
        starts = [at for at, _ in places]
        assert got[i] == (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
    assert scan_licenses(frame(spark, rows).limit(0)).count() == 0


def test_endorsement_clause_with_a_long_holder_name(spark):
    holder = "the University of California, Lawrence Berkeley National Laboratory, U.S. Dept. of Energy nor the names of its contributors"
    clause = f"Neither the name of {holder} may be used to endorse or promote products derived from this software."
    got = scan_licenses(frame(spark, [(1, clause), (2, f"{clause} {clause}")])).collect()
    assert [r["labels"] for r in got] == ["bsd-3-clause"] * 2


def test_byte_pairs_equal_the_library_and_decode_to_the_text(spark, texts):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=read_ranks(path), special_tokens={})
    odd = [(200, "a b\x85c ²½ 日本 don't   \n\n x"), (201, "<|endoftext|>"), (202, "ab" * 500)]
    rows = {r["doc_id"]: r for r in encode_documents(frame(spark, texts + odd), path).collect()}
    for i, text in texts + odd:
        assert rows[i]["token_ids"] == library.encode_ordinary(text or "") and rows[i]["decoded_text"] == (text or "")
    encoder, pick = BytePairEncoder(read_ranks(path)), random.Random(3)
    for word in ["the" * 40, "a" * 999, *("".join(pick.choice("etaoinshrdluéß") for _ in range(400)) for _ in range(50))]:
        assert encoder.merge_long(word.encode()) == library.encode_ordinary(word)
    start = time.process_time()
    huge = "".join(pick.choice("etaoinshrdlu") for _ in range(1_000_000))
    assert b"".join(map(encoder.pieces.get, encoder.merge_long(huge.encode()))) == huge.encode()
    assert time.process_time() - start < 60


def test_unigram_counts_equal_the_library_with_and_without_ties():
    tokenizers = pytest.importorskip("tokenizers")
    pick = random.Random(2)
    for ties in (True, False) * 10:
        pieces = {c: -pick.choice([5, 6, 7.5, 8]) for c in "▁abcd"}
        for _ in range(40):
            piece = pick.choice(["", "", "▁"]) + "".join(pick.choice("abcd") for _ in range(pick.choice([2, 3, 4])))
            pieces[piece] = -pick.choice([4, 6, 7, 9.5, 11]) if ties else -pick.uniform(4, 14)
        library = tokenizers.Tokenizer(tokenizers.models.Unigram([("<unk>", 0.0), *pieces.items()], 0, False))
        library.pre_tokenizer = tokenizers.pre_tokenizers.Metaspace()
        counter = PieceCounter(pieces)
        for _ in range(100):
            text = " ".join("".join(pick.choice("abcd") for _ in range(pick.choice([1, 3, 9, 30]))) for _ in range(pick.choice([1, 4])))
            assert counter.count(text) == len(library.encode(text).ids)


def test_unigram_counts_equal_an_exhaustive_search(spark):
    pieces = {"▁": -3.0, "a": -2.0, "b": -2.0, "ab": -3.0, "▁ab": -4.0, "ba": -3.0, "aba": -7.0}

    def best(text):
        if not text:
            return 0.0, 0
        options = [(s + best(text[: -len(p)])[0], -best(text[: -len(p)])[1] - 1) for p, s in pieces.items() if text.endswith(p)]
        return (lambda top: (top[0], -top[1]))(max(options))

    counter = PieceCounter(pieces)
    for text in ("a", "ab", "abab ba", "bbab  ab", "aab bab"):
        score = best("▁" + text.replace(" ", "▁"))
        assert counter.count(text) >= score[1]
    rows = [(1, "ab"), (2, None), (3, ""), (4, "é")]
    assert {r["doc_id"]: r["n_tokens"] for r in count_tokens(frame(spark, rows), pieces).collect()} == {1: 1, 2: 0, 3: 0, 4: 3}
