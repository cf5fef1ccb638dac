"""Mix targets worked out by hand, and what the mix takes."""

from collections import defaultdict

from strata.llm.mixing import _targets, mix_sources


def test_targets():
    # 1.5 x 400 = 600 words by 5:2:1; "a" stops at 200, the rest get 400 by 2:1, "b" stops at 200, "c" takes 200.
    assert _targets([("c", 200), ("a", 100), ("b", 100)], (5, 2, 1), 1.5, 2) == [("a", 100, 200.0), ("b", 100, 200.0), ("c", 200, 200.0)]
    assert [s for s, _, _ in _targets([(None, 1), ("b", 1), ("B", 1)], (5, 2, 1), 1.5, 2)] == ["B", "b", None]


def test_mix(spark):
    rows = [(i, "w " * (i * 7 % 90), ["a", "b", "c", "d", None][i % 5], "x") for i in range(3000)] + [(1, None, "b", "x"), (None, "w w", "a", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    mix = mix_sources(df, block_rows=50).collect()
    taken, target = defaultdict(int), {}
    for r in mix:
        assert r.taken == r.size * r.copies <= 2 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert len(mix) == len(rows) and all(abs(taken[s] - target[s]) <= 0.005 * target[s] for s in target)
    key = lambda r: (r.doc_id or -1, r.size, r.copies)
    assert sorted(map(key, mix)) == sorted(map(key, mix_sources(df.repartition(7), block_rows=50).collect()))
    assert mix_sources(df.limit(0)).collect() == []


def test_small_source_with_one_very_long_text(spark):
    # "a" can give all of its target; "b" must leave some out, but half of its words are one text.
    sizes = [("a", 9000)] + [("b", 5000)] + [("b", 20 + 7 * i % 150) for i in range(60)]
    df = spark.createDataFrame([(i, "w " * n, s) for i, (s, n) in enumerate(sizes)], "doc_id long, text string, source string")
    mix = mix_sources(df, weights=(5, 1), share=0.9).where("source = 'b'").collect()
    assert 0 < mix[0].target < mix[0].source_size
    assert abs(sum(r.taken for r in mix) - mix[0].target) <= 10
