"""Personal data, all made up for the tests, plain and disguised."""

import random
import re
import time

from strata.llm.personal_data import KINDS, all_spans, find_personal_data, plain_spans, redact

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    for k, kind in enumerate(KINDS):
        for m in re.finditer(PATTERNS[kind], text):
            digits = re.sub(r"\D", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else 0,
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                yield m.start(), k, m.end()


def test_plain_spans_match_the_patterns():
    rng = random.Random(2)
    parts = ["a.b", "@", "x-y.org", ".", " ", "-", "+", "(", ")", "4111 1111 1111 1111", "10.0.0.1", "255", "300", "7", "é", "_", "+49 (30) 1234-567"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 14)))
        assert plain_spans(text) == sorted(expected(text)), text


def test_disguises_map_back_to_the_source():
    for text, found in {
        "mail jo.doe [at] mail (dot) example now": "jo.doe [at] mail (dot) example",
        "write jo at example dot org please": "jo at example dot org",
        "ｊｏ＠example.org": "ｊｏ＠example.org",
        "call plus one five five five zero one two three four five six ok": "plus one five five five zero one two three four five six",
        "jоe@exаmple.org": "jоe@exаmple.org",
    }.items():
        assert found in [text[a:b] for a, _, b in all_spans(text)[1]], text
    for text in ("jo at example.org", "jo @ example.org", "jo @ example . org", "jo [at] example.org", "jo@example dot org", "jo at example{.}org",
                 "192[.]168[.]1[.]10", "192 dot 168 dot 1 dot 10", "192(dot)168.1 . 10"):
        assert [f"see {text}, ok"[a:b] for a, _, b in all_spans(f"see {text}, ok")[1]] == [text]
    for text in ("open at 10.30 or at 6.30pm", "two @ 3.50 each", "he was at home. Then", "a 1 . 2 . 3 b", "300 dot 1 dot 1 dot 1"):
        assert all_spans(text)[1] == [], text
    assert all_spans("look at example.com")[1] == all_spans("Looking at node.js now")[1] == []
    assert redact_text("write jo at example.org or email us at example.com") == "write <EMAIL> or email <EMAIL>"
    assert [b for _, _, b in all_spans("jo@example.org . then")[1]] == [14]
    assert all_spans("meet me at noon. dot the letters one by one, two at a time")[1] == []


def redact_text(text):
    for start, _, end in reversed(all_spans(text)[1]):
        text = text[:start] + "<EMAIL>" + text[end:]
    return text


def test_long_runs_of_white_space_take_no_time():
    for gap in (" ", "\n", " ( "):
        started = time.process_time()
        assert all_spans("call 5" + gap * 1_000_000 + "6 dot 7")[1] == []
        assert time.process_time() - started < 2


def test_a_disguise_within_a_plain_match_is_masked_whole(spark):
    texts = ["jоe@example.org", "joe@mail.example.cоm", "joe@mail.example dot org", "joe@mail.exаmple.org"]  # some letters are Cyrillic
    df = spark.createDataFrame([(i, f"to {t}, ok") for i, t in enumerate(texts)], "doc_id long, text string")
    assert [r.text for r in redact(df).collect()] == ["to <EMAIL>, ok"] * len(texts)
    assert [tuple(s) for s in find_personal_data(df.limit(1)).first().plain] == [("email", 5, 18)]


def test_frames(spark):
    df = spark.createDataFrame([(1, "é a@b.org", 9, "k"), (2, None, None, None), (None, "", 0, "k")], "doc_id long, text string, n_chars long, spans string")
    assert {r.doc_id: [tuple(s) for s in r.spans] for r in find_personal_data(df).collect()} == {1: [("email", 2, 9)], 2: [], None: []}
    assert [tuple(r) for r in redact(df).collect()] == [(1, "é <EMAIL>", 9, "k"), (2, None, None, None), (None, "", 0, "k")]
    assert redact(df.limit(0)).collect() == find_personal_data(df.limit(0)).collect() == []
