"""Held-out accuracy of the resampler on made-up good and bad texts."""

import random

from strata.llm.resampling import resample, score

SCHEMA = "doc_id long, text string, log_weight string"


def test_held_out(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(500)]
    good = lambda: " ".join(rng.choices(words, k=80))
    rows = [(i, good() if i % 4 else " ".join(w + "###" if i % 8 else w + " spam" for w in rng.choices(words, k=60))) for i in range(1200)]
    rows += [(2000, None), (2001, " "), (None, good())]
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    labels = spark.createDataFrame([(i, i % 4 != 0) for i in range(0, 600)], "doc_id long, target boolean")
    drawn = resample(df, labels).collect()
    held_out = {r.doc_id for r in drawn if r.doc_id >= 600}
    want = {i for i in range(600, 1200) if i % 4}
    assert len(held_out ^ want) <= 0.02 * len(want)
    assert {r.doc_id for r in resample(df, labels, size=100).collect()} <= {r.doc_id for r in drawn}
    assert resample(df, labels, size=100).count() == 100
    assert resample(df, labels.limit(0)).count() == 1200
    assert resample(df.limit(0), labels).collect() == []
    assert {r.log_weight for r in score(df, labels).where("doc_id >= 2000").collect()} == {None}


def test_a_bad_passage_counts_in_a_long_text(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(20000)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    rows = [(i, text(60) + " vile " * (i % 4 == 0) + " " + text(20)) for i in range(1200)]
    rows += [(2000, text(15000)), (2001, f"{text(7000)} vile {text(8000)}")]  # "vile" stands for a toxic word
    labels = spark.createDataFrame([(i, i % 4 != 0) for i in range(1200)], "doc_id long, target boolean")
    drawn = resample(spark.createDataFrame(rows, "doc_id long, text string"), labels)
    assert [r.doc_id for r in drawn.where("doc_id >= 2000").collect()] == [2000]
