"""Benchmark contamination against a search of every window in every text."""

import random
import re

from strata.llm.decontamination import find_contamination


def words_of(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def expected(docs, items):
    out = {}
    for doc_id, text in docs:
        own, hit, names = words_of(text), set(), set()
        for item, item_text in items:
            words = words_of(item_text)
            size = min(13, len(words))
            for s in range(len(words) - size + 1) if words else ():
                for p in range(len(own) - size + 1):
                    if own[p : p + size] == words[s : s + size]:
                        hit |= set(range(p, p + size))
                        names |= {str(item)} if item is not None else set()
        out[doc_id] = (len(own), len(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(own))
    return out


def test_matches_brute_force(spark):
    rng = random.Random(11)
    words = ["the", "of", "É", "é", "x1", "Zug", *(f"w{i}" for i in range(60))]
    text = lambda n: " ".join(rng.choices(words, k=n))
    items = [(i, text(rng.choice([2, 3, 5, 12, 13, 14, 30]))) for i in range(25)]
    items += [(25, items[3][1]), (None, text(20)), (26, None), (27, " - "), (28, "rareword"), (29, "the " * 14)]
    docs = []
    for i in range(60):
        item = words_of(rng.choice(items)[1])
        docs.append((i, f"{text(rng.randrange(30))}, {' - '.join(item[rng.randrange(3):]).upper()}! {text(rng.randrange(200))}"))
    docs += [(60, None), (61, ""), (62, "a rareword"), (63, "the " * 40), (64, items[26][1])]
    got = find_contamination(
        spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, window string").repartition(3),
        spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, key int"))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in got.collect()} == expected(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert [r.n_hit for r in find_contamination(docs, items.limit(0)).collect()] == [0]
    assert find_contamination(docs.limit(0), items).collect() == []
