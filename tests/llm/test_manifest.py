"""Manifests against trees built in plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from strata.llm.manifest import build_manifest, verify_documents

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, node string, tree int"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """The root, and for each leaf the nodes beside its way up."""
    beside, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf_no, at in enumerate(place):
            run = nodes[at // 8 * 8 : at // 8 * 8 + 8]
            beside[leaf_no].append((run[: at % 8], run[at % 8 + 1 :]))
        nodes, place = [h(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)], [at // 8 for at in place]
    return nodes[0], beside


@pytest.fixture(scope="module")
def rows():
    """Documents invented for the test, in languages of 1 to 1100 rows."""
    rng = random.Random(4)
    sizes = {None: 3, "": 1, "de": 8, "en": 1100, "fr": 9, "it": 512, "ét": 65}
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    ids = rng.sample(range(-5000, 5000), len(langs))
    return [(i, rng.choice([None, "web", "é"]), lang, rng.choice([None, 7]), rng.choice([None, "", f"Text {i} é"])) for i, lang in zip(ids, langs)]


def test_matches_plain_trees(spark, rows):
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(6)
    changed = df.where("pmod(doc_id, 11) <> 5").withColumn("text", F.when(F.col("doc_id") % 7 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text")))
    got = {r.doc_id: r for r in verify_documents(build_manifest(df), changed).collect()}

    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    own = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: r[0]) for lang in langs}
    trees = {lang: tree([leaf(r) for r in own[lang]]) for lang in langs}
    root, above = tree([trees[lang][0] for lang in langs])
    assert len(got) == len(rows)
    for n, lang in enumerate(langs):
        for row, beside in zip(own[lang], trees[lang][1]):
            r = got[row[0]]
            way = beside + above[n]
            assert (r.leaf, r.subroot, r.root) == (leaf(row), trees[lang][0], root)
            assert r.proof_sha256 == h(*(x for before, after in way for x in before + after))
            if row[0] % 11 == 5:  # gone
                assert r.folded_root is None and not r.verified
                continue
            node = leaf((*row[:4], row[4] + "!") if row[0] % 7 == 0 and row[4] is not None else row)
            for before, after in way:
                node = h(*before, node, *after)
            assert r.folded_root == node and r.verified == (node == root)
    assert 1000 < sum(r.verified for r in got.values()) < 1500


def test_odd_rows(spark):
    rows = [(1, "a", "en", 1, "x")] * 3 + [(1, "a", "en", 1, "y"), (None, None, None, None, None)]
    df = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    got = verify_documents(build_manifest(df), df).collect()
    assert len(got) == 5 and all(r.verified for r in got)
    assert verify_documents(build_manifest(df.limit(0)), df.limit(0)).collect() == []
    one = verify_documents(build_manifest(df.limit(1)), df.limit(1)).first()
    assert one.root == one.leaf == one.subroot == one.folded_root and one.proof_sha256 == h()
