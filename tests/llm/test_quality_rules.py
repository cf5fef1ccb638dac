"""Quality measures against plain counting, and limits that adapt to a group."""

from collections import Counter

from strata.llm.quality_rules import apply_rules

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def expected(text):
    blank = " \t\n\x0b\x0c\r"
    words = [w for w in "".join(" " if c in blank else c for c in text or "").split(" ") if w]
    lines = [x for x in (text or "").split("\n") if x.strip(blank)]
    triples = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if triples[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def test_measures(spark, made_up_texts):
    texts = [*made_up_texts, "a b\na b\n\n\nc #|é", "x y z x y z x y z"]
    df = spark.createDataFrame([(i, t, None, "s", "x") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in apply_rules(df).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}


def test_limits_follow_each_group(spark):
    prose = lambda i: " ".join(f"w{i}x{j}" for j in range(60))
    table = lambda i: " | ".join(f"c{i}x{j}" for j in range(60))
    rows = [(i, prose(i), "en", "web", None) for i in range(60)] + [(100, table(1), "en", "web", None)]
    rows += [(200 + i, table(i), "en", "tables", None) for i in range(60)] + [(300, None, None, None, None)]
    kept = {r.doc_id: r.kept for r in apply_rules(spark.createDataFrame(rows, SCHEMA), min_group=20).collect()}
    assert not kept[100] and not kept[300] and all(v for k, v in kept.items() if k not in (100, 300))
