"""SimHash groups against fingerprints and links computed one by one."""

import random

import numpy as np
import xxhash

from strata.llm import near_copies as nc


def fingerprint(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w.decode() for w in low.encode().split()]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(items):
    """Smallest id reachable over links of at most three bits; items: (id, bits)."""
    parent = {i: i for i, _ in items}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in items:
        for j, b in items:
            if (a ^ b).bit_count() <= 3:
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    return {i: root(i) for i, _ in items}


def test_matches_brute_force(spark, made_up_texts):
    rows = list(enumerate(made_up_texts, 10))
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, bits string").repartition(3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in nc.near_copies(df).collect()}
    prints = [(i, fingerprint(t)) for i, t in rows]
    groups = components(prints)
    assert got == {i: (f"{b:016x}", groups[i]) for i, b in prints}
    assert nc.near_copies(df.limit(0)).collect() == []


def test_links_join_chains_and_dense_groups(spark):
    rng = random.Random(3)
    bits = {rng.getrandbits(64) for _ in range(150)}
    for center in list(bits)[:3]:  # one chain of small steps and two dense groups
        for _ in range(200):
            near = center
            for b in rng.sample(range(64), rng.randrange(1, 4)):
                near ^= 1 << b
            bits.add(near)
            center = near if len(bits) % 3 == 0 else center
    signed = [b - (1 << 64) if b >> 63 else b for b in bits]
    links = nc._links(spark.createDataFrame([(b,) for b in signed], "bits long"))
    from strata.operators.components import connected_components

    got = {r.node: r.component for r in connected_components(links).collect()}
    got |= {b: b for b in signed if b not in got}
    by = lambda d: {frozenset(k for k in d if d[k] == v) for v in d.values()}
    assert by(got) == by(components([(s, s & (2**64 - 1)) for s in signed]))
    assert links.count() < 40 * len(bits)


def test_pivot_distances_bound_the_difference():
    a, b = np.array([5, 2**63 + 1], np.uint64), np.array([7, 2**63 + 9], np.uint64)
    gap = np.abs(nc._distances(a) - nc._distances(b)).max(axis=1)
    assert (gap <= np.bitwise_count(a ^ b)).all()


def test_rows_without_id(spark):
    df = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (None, "far away words here")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in nc.near_copies(df).collect())
    assert got == [(0, 0), (0, 4), (4, 4), (4, 4)]
