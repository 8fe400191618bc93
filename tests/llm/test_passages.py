"""Repeated passages against a brute-force comparison of all windows."""

import random

from bizregister.llm.passages import remove_repeated_passages


def brute_force(rows, window):
    first = {}
    words = {i: (t or "").encode().split() for i, t in rows}
    for i in sorted(words):
        for p in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][p:p + window]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for p in range(len(w) - window + 1):
            if first[tuple(w[p:p + window])] < i:
                gone.update(range(p, p + window))
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone).decode()
        out[i] = (kept, len(w), len(gone))
    return out


def check(spark, rows, window, minimizer, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.kept_text, r.n_words, r.n_removed)
           for r in remove_repeated_passages(docs, window=window, minimizer=minimizer, **options).collect()}
    assert got == brute_force(rows, window)
    return got


def made_up_corpus(seed):
    """Invented texts: few words, shared passages, periodic runs, copies and odd rows."""
    rng = random.Random(seed)
    text = lambda n, v: [f"w{rng.randrange(v)}" for _ in range(n)]
    shared = [text(rng.randrange(5, 40), 50) for _ in range(6)]
    rows = []
    for i in range(80):
        words = []
        for _ in range(rng.randrange(5)):
            words += rng.choice([text(rng.randrange(20), 50), rng.choice(shared), text(12, 2), ["x"] * 15])
        rows.append((i * 3 - 50, rng.choice([" ", "  ", "\n\t"]).join(words)))
    return rows + [(1000, None), (1001, ""), (1002, " \n "), (1003, rows[5][1]), (1004, rows[5][1]),
                   (1005, " ".join(["x"] * 3000)), (1006, "é ü " * 30)]


def test_equals_brute_force(spark):
    for seed in range(2):
        got = check(spark, made_up_corpus(seed), window=8, minimizer=3)
        assert sum(r[2] for r in got.values()) > 300


def test_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, doc string, key string")
    assert remove_repeated_passages(empty).count() == 0
    odd = spark.createDataFrame([(1, "a b c", "x"), (None, "a b c", None), (2, "a b c d", "y")],
                                "doc_id long, text string, first string")
    got = {r.doc_id: r.kept_text for r in remove_repeated_passages(odd, window=3, minimizer=1).collect()}
    assert got == {1: "a b c", None: "a b c", 2: "d"}
