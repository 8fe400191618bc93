"""Benchmark passages: planted copies with changed words, clean documents, odd rows."""

import random

from pyspark.sql import functions as F

from bizregister.llm.contamination import STRETCH, best_stretch, contaminated_documents


def test_planted_passages_are_found(spark):
    rng = random.Random(5)
    prose = lambda n: [f"w{int(rng.paretovariate(0.5)) % 5000}" for _ in range(n)]
    items = [prose(rng.randrange(15, 60)) for _ in range(40)] + [prose(200), ["one", "two"], []]
    docs, want = [], set()
    for i in range(300):
        words = prose(rng.randrange(200))
        if i % 3 == 0:
            k = rng.randrange(41)
            copy = list(items[k])
            for j in rng.sample(range(len(copy)), len(copy) // 10):
                copy[j] = "changed"
            at = rng.randrange(len(words) + 1)
            words[at:at] = [w.upper() + "!!" for w in copy]
            want.add((i, k))
        docs.append((i, " ".join(words), "x"))
    docs += [(1000, None, "x"), (1001, "", "x"), (None, " ".join(items[0]), "x"), (1002, "one two", "x"),
             (1003, " ".join(items[40][60:120]), "x"), (1003, " ".join(items[40][60:120]), "x")]
    want.add((1003, 40))
    benchmark = [(k, " ".join(w)) for k, w in enumerate(items)] + [(99, None)]
    frames = (spark.createDataFrame(docs, "doc_id long, text string, item string"),
              spark.createDataFrame(benchmark, "item_id long, text string"))
    for limit in (0, 10**6):
        got = contaminated_documents(*frames, broadcast_limit=limit).collect()
        assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want)
        assert all(r.overlap >= 0.8 for r in got)
    assert contaminated_documents(frames[0].limit(0), frames[1]).count() == 0
    assert contaminated_documents(frames[0], frames[1].limit(0)).count() == 0


def test_excerpts_are_found_wherever_they_start(spark):
    items = {1: [f"a{i}" for i in range(59)], 2: [f"b{i}" for i in range(30)], 3: [f"c{i}" for i in range(500)]}
    around = lambda words: " ".join(["before", "it", *words, "after", "it"])
    docs = [(f"{k} {size} {at}", around(item[at:at + size])) for k, item in items.items()
            for size in (STRETCH, 24, 30) for at in range(0, len(item) - size + 1, 1 if k < 3 else 17)]
    short = [(f"short {at}", around(items[1][at:at + 9])) for at in range(50)]
    got = contaminated_documents(spark.createDataFrame(docs + short, "doc_id string, text string"),
                                 spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.overlap) for r in got} == {(i, int(i[0]), 1.0) for i, _ in docs}


def test_best_stretch_equals_a_search_of_all(spark):
    rng = random.Random(3)
    rows = [([int(rng.random() < 0.75) for _ in range(rng.randrange(1, 50))],) for _ in range(300)]
    least = F.least(F.size("equal"), F.lit(13))
    for equal, got in spark.createDataFrame(rows, "equal array<int>").select("equal", best_stretch(F.col("equal"), least, 0.8)).collect():
        n = len(equal)
        shares = [sum(equal[a:b]) / (b - a) for a in range(n) for b in range(a + min(n, 13), n + 1)]
        assert (got >= 0.8) == (max(shares) >= 0.8) and got in shares
