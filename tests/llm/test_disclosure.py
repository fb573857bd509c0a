"""Personal data found by form against plain patterns, and words that reveal it. All data are made up for the test."""

import random
import re
import time

from faretrail.llm.disclosure import find_entities, private_data_report, remove_private_data

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP, CARD, PHONE = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"


def by_pattern(text):
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m[0])
    tests = {
        "email": (EMAIL, lambda m: True),
        "ip": (IP, lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (CARD, lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (PHONE, lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, right) in tests.items() for m in re.finditer(pattern, text) if right(m)]


def test_spans_equal_plain_patterns():
    pick = random.Random(9)
    pieces = ["a@b.c", "@", ".", "_x@y-z.org", "é", " ", "-", "+", "1", "255", "256", "0", "(", ")", "1.2.3.4", "4111 1111 1111 1111", "+1 (212) 555-0100", "%", "\n", "٣"]
    for _ in range(20_000):
        text = "".join(pick.choice(pieces) for _ in range(pick.randrange(1, 14)))
        assert find_entities(text) == by_pattern(text), text


def test_long_runs_take_linear_time():
    start = time.process_time()
    for text in ("a" * 1_000_000, "1" * 1_000_000, "1." * 500_000, "+1" * 500_000, "a@" * 500_000, "1 " * 500_000, "@a." * 300_000):
        find_entities(text)
    assert time.process_time() - start < 30


def test_words_that_reveal_an_address_go_too(spark):
    pick = random.Random(3)
    filler = lambda n: " ".join(pick.choice(("rain", "river", "stone", "bridge", "evening", "window", "garden")) for _ in range(n))
    rows = [(i, f"{filler(5)} Quillon writes {filler(3)} q.lane@mail.example, {filler(6)}. Ask Quillon.") for i in range(5)]
    rows += [(i, f"{filler(12)} writes {filler(5)}. Ask") for i in range(10, 80)]
    rows += [(i, "copied words: zanzibar beside 10.0.0.1 only") for i in range(80, 90)]
    rows += [(100, None), (101, ""), (102, "Call +1 (212) 555-0100"), (None, "no id but x@y.example"), (102, "twice")]
    docs = spark.createDataFrame([(i, t, "s", "e") for i, t in rows], "doc_id long, text string, spans string, entity string")
    got = remove_private_data(docs).collect()
    assert len(got) == len(rows)
    texts = {r["doc_id"]: (r["clean_text"], [s["kind"] for s in r["spans"]]) for r in got if r["doc_id"] not in (102, None)}
    for i, text in rows[:5]:
        assert texts[i] == (text.replace("Quillon", "").replace("q.lane@mail.example", "[email]"), ["email", "term", "term"])
    assert all(texts[i] == (text, []) for i, text in rows[5:75])
    assert texts[80] == ("copied words: zanzibar beside [ip] only", ["ip"]) and texts[100] == texts[101] == ("", [])
    generalised = remove_private_data(docs, remove_at=2.0).filter("doc_id = 0").first()["clean_text"]
    assert generalised == rows[0][1].replace("Quillon", "[name]").replace("q.lane@mail.example", "[email]")
    assert remove_private_data(docs.limit(0)).count() == 0


def test_report(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "x@y.example 1.2.3.4"), (2, None)], "doc_id long, text string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    rows = {r["doc_id"]: r for r in private_data_report(spark, scratch_dir).collect()}
    assert tuple(rows[1])[1:5] == (1, 1, 0, 0) and rows[1]["spans"] == "email:0:11,ip:12:19" and rows[2]["spans"] == ""
