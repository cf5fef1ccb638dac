"""Repeated byte strings against a brute-force search over all windows."""

import random

import numpy as np

from strata.llm.repeated_strings import remove_repeated_strings, sort_suffixes

SCHEMA = "doc_id long, text string, kept string, cuts int"


def expected(rows):
    data = {i: (t or "").encode() for i, t in rows}
    first = {}
    for i in sorted(data):
        for p in range(len(data[i]) - 49):
            first.setdefault(data[i][p : p + 50], i)
    out = {}
    for i, own in data.items():
        gone = {q for p in range(len(own) - 49) if first[own[p : p + 50]] < i for q in range(p, p + 50)}
        spans = sum(q - 1 not in gone for q in gone)
        out[i] = (bytes(b for q, b in enumerate(own) if q not in gone), len(own), len(gone), spans)
    return out


def result(df):
    return {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeated_strings(df).collect()}


def made_up(texts):
    """More texts invented for the tests: one character over and over, and copies with small changes."""
    rng = random.Random(8)
    texts = [*texts, "a" * 49, "a" * 50, "a" * 400, "ab" * 300, "a" * 399 + "b", "é" * 90]
    for _ in range(60):
        text = list(rng.choice(texts[:20]) or "")
        for _ in range(rng.randrange(4)):
            text.insert(rng.randrange(len(text) + 1), rng.choice("xyz€"))
        texts.append("".join(text[rng.randrange(20) :]))
    return texts


def test_matches_brute_force(spark, made_up_texts):
    rows = [(i * 7 - 30, t) for i, t in enumerate(made_up(made_up_texts))]
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(5)
    want = expected(rows)
    assert result(df) == want
    assert sum(v[2] for v in want.values()) > 5000
    # Grams whose rows are cut by the end of a batch.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert result(df) == want
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_long_text_in_parts(spark, monkeypatch):
    rng = random.Random(2)
    text = "".join(rng.choices("abcdefgh ", k=9_000_000))
    rows = [(1, text[4_100_000:4_200_000]), (2, text)]
    got = result(spark.createDataFrame(rows, "doc_id long, text string"))
    assert got[1][2] == 0 and got[2][1:] == (9_000_000, 100_000, 1)


def test_odd_rows(spark):
    passage = "".join(f"p{i} " for i in range(20))
    rows = [(None, passage), (5, passage), (5, passage), (7, passage), (7, "other " + passage), (9, passage + "tail"), (10, None)]
    df = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    got = sorted((r.doc_id or 0, bytes(r.kept).decode(), r.n_removed) for r in remove_repeated_strings(df).collect())
    n = len(passage)
    assert got == [(0, passage, 0), (5, passage, 0), (5, passage, 0), (7, "other " + passage, 0), (7, passage, 0), (9, "tail", n), (10, "", 0)]
    assert remove_repeated_strings(df.limit(0)).collect() == []


def test_suffixes_are_sorted():
    rng = np.random.default_rng(3)
    data = np.append(rng.integers(0, 3, 3000).astype(np.uint8), np.zeros(12, np.uint8))
    starts, groups = np.arange(3000), rng.integers(0, 5, 3000)
    order, same = sort_suffixes(data, starts, groups, 12)
    text = data.tobytes()
    key = [(groups[i], text[i : i + 12]) for i in order]
    assert key == sorted(key)
    assert same.tolist() == [i > 0 and key[i] == key[i - 1] for i in range(len(key))]
