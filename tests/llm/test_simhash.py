"""SimHash groups against all pairs, and the covering property of the anchors."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bizregister.llm.components import components
from bizregister.llm.simhash import GOLAY, HAMMING, anchors, links, near_duplicates
from bizregister.llm.storage import materialise


def fingerprint(text, k=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(prints, distance):
    """Smallest id reachable over links, for a dict of fingerprints by id."""
    out = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= distance and out[j] < out[i]:
                    out[i], changed = out[j], True
    return out


@pytest.mark.parametrize("codes", [(GOLAY, GOLAY), (GOLAY, GOLAY, HAMMING)])
def test_home_is_among_the_anchors_of_every_near_word(codes):
    rng = random.Random(1)
    for _ in range(50):
        x = rng.getrandbits(64)
        y = x ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
        row, anchor, home = anchors(np.array([x, y], np.uint64), 2, codes)
        assert home.sum() == 2 and anchor[home & (row == 0)][0] in anchor[row == 1]
        assert len(set(anchor[row == 0])) == (row == 0).sum()


def test_groups_equal_all_pairs(spark):
    rng = random.Random(2)
    base = [" ".join(f"W{rng.randrange(300)}" for _ in range(rng.randrange(1, 60))) for _ in range(25)]
    texts = base + [t + " tail" for t in base] + [base[0].lower(), base[1], None, "", " \n", "a", "a b", "A  b"]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i * 7 - 99, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, print string")
    prints = {i * 7 - 99: fingerprint(t) for i, t in enumerate(texts)}
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in near_duplicates(docs).collect()}
    want = groups(prints, 2)
    assert got == {i: (prints[i], want[i]) for i in prints}


@pytest.mark.parametrize("crowd", [0, 3, 1000])
def test_crowded_anchors_give_the_same_groups(spark, crowd):
    rng = random.Random(3)
    prints = {}
    for centre in (rng.getrandbits(64) for _ in range(4)):
        for _ in range(60):
            prints.setdefault(centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)), len(prints))
    by_id = {i: p for p, i in prints.items()}
    nodes = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in by_id.items()], "node long, print long")
    found = {r.node: r.component for r in components(links(nodes, crowd=crowd)).collect()}
    want = groups(by_id, 2)
    assert {i: found.get(i, i) for i in by_id} == want


@pytest.mark.parametrize("distance", [0, 1])
def test_crowds_keep_to_smaller_distances(spark, distance):
    rng = random.Random(4)
    centre = rng.getrandbits(63)
    prints = list({centre ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for _ in range(150)})
    nodes = spark.createDataFrame(list(enumerate(prints)), "node long, print long")
    found = links(nodes, distance=distance, crowd=0).collect()
    assert all((prints[r.a] ^ prints[r.b]).bit_count() <= distance for r in found)
    got = {r.node: r.component for r in components(links(nodes, distance=distance, crowd=0)).collect()}
    assert {i: got.get(i, i) for i in range(len(prints))} == groups(dict(enumerate(prints)), distance)


def test_replicas_are_never_broadcast(spark):
    nodes = materialise(spark.range(1000).select(F.col("id").alias("node"), F.xxhash64("id").alias("print")), "nodes")
    plan = links(nodes)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [anchor" in plan
    assert not re.search(r"BroadcastHashJoin \[anchor\S*\], \[anchor\S*\], Inner", plan)


def test_tables_that_grow_with_the_corpus_are_never_broadcast(spark, monkeypatch):
    plans = []

    def recorded(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialise(df, name)

    for module in ("simhash", "components"):
        monkeypatch.setattr(f"bizregister.llm.{module}.materialise", recorded)
    texts = [" ".join(f"w{i}" for i in range(k, k + 400)) + tail for k in range(5) for tail in ("", " tail")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    recorded(near_duplicates(docs), "result")
    joins = [j for plan in plans for j in re.findall(r"(\w+Join) .*(?:Inner|LeftOuter)", plan)]
    assert len(joins) >= 5 and set(joins) == {"SortMergeJoin"}


def test_components_of_chains_and_repeats(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, 50), (50, 100), (7, 7), (60, 100)]
    got = {r.node: r.component for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {100: 50, 60: 50}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
