"""Repeated passages against a brute-force search over all windows."""

from strata.llm.repeated_passages import remove_repeats

SCHEMA = "doc_id long, text string, part string, keys int"


def expected(rows):
    blank = " \t\n\x0b\x0c\r"
    split = lambda t: "".join(" " if c in blank else c for c in t or "").split(" ")
    words = {i: [w for w in split(t) if w] for i, t in rows}
    first = {}
    for i in sorted(words):
        for p in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][p : p + 13]), i)
    out = {}
    for i, own in words.items():
        gone = {q for p in range(len(own) - 12) if first[tuple(own[p : p + 13])] < i for q in range(p, p + 13)}
        out[i] = (" ".join(w for q, w in enumerate(own) if q not in gone), len(own), len(gone))
    return out


def test_matches_brute_force(spark, made_up_texts):
    rows = [(i * 7 - 30, t) for i, t in enumerate(made_up_texts)]
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(5)
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeats(df).collect()}
    assert got == expected(rows)
    assert sum(v[2] for v in got.values()) > 500


def test_odd_rows(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    rows = [(None, passage), (5, passage), (5, passage), (9, passage + " tail"), (10, None)]
    df = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    got = sorted((r.doc_id or 0, r.text, r.n_removed) for r in remove_repeats(df, groups=3).collect())
    assert got == [(0, passage, 0), (5, passage, 0), (5, passage, 0), (9, "tail", 20), (10, "", 0)]
    assert remove_repeats(df.limit(0)).collect() == []
