import random

import pytest

from bizregister.llm.mixing import mix_sources


def allot(sizes: dict, weights: dict, repeats: int) -> dict:
    """Share out round by round what sources above their limit can't give."""
    total, full = sum(sizes.values()), {}
    while True:
        rest = {s: w for s, w in weights.items() if s not in full}
        left = total - sum(full.values())
        shares = {s: left * w / sum(rest.values()) for s, w in rest.items()}
        over = {s: repeats * sizes[s] for s in rest if shares[s] > repeats * sizes[s]}
        if not over:
            return full | shares
        full |= over


def corpus(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, text string, size string")


def test_each_source_gives_its_target(spark):
    rng = random.Random(3)
    per_source = {"a": 900, "b": 30, "c": 60, None: 200}
    rows = [(i, s, " \t".join(["w"] * rng.randint(1, 40)), "x")
            for i, s in enumerate(s for s, n in per_source.items() for _ in range(n))]
    weights = {"a": 1, "b": 2, "c": 3, None: 1}
    frame = spark.createDataFrame(list(weights.items()), "source string, weight int")
    mixed = mix_sources(corpus(spark, rows), frame).collect()
    sizes = {s: sum(len(t.split()) for _, x, t, _ in rows if x == s) for s in weights}
    want = allot(sizes, weights, 3)
    sources = {i: s for i, s, _, _ in rows}
    taken = dict.fromkeys(weights, 0)
    for r in mixed:
        s = sources[r.doc_id]
        assert (r.source_size, r.target) == (sizes[s], pytest.approx(want[s]))
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size)
        taken[s] += r.taken
    assert len(mixed) == len(rows)
    assert want["b"] == 3 * sizes["b"]  # a source at its limit
    for s in weights:
        assert abs(taken[s] - want[s]) <= 80  # two documents at most
    assert sum(sizes.values()) - 40 <= sum(taken.values()) <= sum(sizes.values())
    again = mix_sources(corpus(spark, rows[::-1]).repartition(7), frame).collect()
    assert sorted(again) == sorted(mixed)


def test_sizes_count_words(spark):
    texts = [None, "", " \n\t ", "one", "  two words \r\n", "a\x0bb\x0cc", "no break", "x " * 50_000]
    docs = corpus(spark, [(i, "s", t, None) for i, t in enumerate(texts)])
    mixed = mix_sources(docs, spark.createDataFrame([("s", 1)], "source string, weight int")).collect()
    assert {r.doc_id: r["size"] for r in mixed} == dict(enumerate([0, 0, 0, 1, 2, 3, 1, 50_000]))
    assert all(r.taken == r["size"] for r in mixed)


def test_sources_without_weight_give_nothing_and_empty_tables_work(spark):
    weights = spark.createDataFrame([("a", 1), ("b", 0)], "source string, weight int")
    docs = corpus(spark, [(1, "a", "x y", None), (1, "a", "x y", None), (2, "b", "x", None), (3, None, "x", None)])
    mixed = mix_sources(docs, weights).collect()
    assert sum(r.taken for r in mixed if r.doc_id == 1) in (4, 6) and not any(r.taken for r in mixed if r.doc_id != 1)
    assert mix_sources(docs.limit(0), weights).count() == 0
    assert [r.taken for r in mix_sources(corpus(spark, [(1, "a", None, None)]), weights).collect()] == [0]
