"""The trigram model against a plain dictionary version of the same formulas."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from bizregister.llm import language_model
from bizregister.llm.language_model import text_scores, train_trigrams


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def discount(counts):
    n = [0] + [max(1, sum(c == k for c in counts)) for k in (1, 2, 3, 4)]
    y = n[1] / (n[1] + 2 * n[2])
    found = [1 - 2 * y * n[2] / n[1], 2 - 3 * y * n[3] / n[2], 3 - 4 * y * n[4] / n[3]]
    return [0] + [min(max(d, 0.1), k - 0.1) for k, d in enumerate(found, 1)]


def plain_model(texts):
    """Probability of a token after two others, from dictionaries of counts."""
    words, triples = Counter(), Counter()
    for t in texts:
        row = tokens(t)
        words.update(row)
        triples.update(zip([None, None, *row], [None, *row], row))
    pairs = Counter((v, w) for _, v, w in triples)
    before, after, following = Counter(w for _, w in pairs), defaultdict(list), defaultdict(list)
    for (v, _), c in pairs.items():
        after[v].append(c)
    for (u, v, _), c in triples.items():
        following[u, v].append(c)
    d3, d2, d1 = (discount(x.values()) for x in (triples, pairs, before))
    spread = sum(d1[min(n, 3)] for n in before.values()) / len(pairs)

    def mixed(c, others, d, lower):
        if not others:
            return lower
        return (c - d[min(c, 3)] + sum(d[min(x, 3)] for x in others) * lower) / sum(others)

    def probability(u, v, w):
        alone = (before[w] - d1[min(before[w], 3)]) / len(pairs) + spread / (len(words) + 1)
        return mixed(triples[u, v, w], following.get((u, v)), d3, mixed(pairs[v, w], after.get(v), d2, alone))
    return words, probability


@pytest.mark.parametrize("shards", [1, 5])
def test_scores_equal_the_plain_model(spark, monkeypatch, shards):
    rng = random.Random(4)
    word = lambda: "W" + str(int(rng.paretovariate(0.7)) % 500)
    learn = [" ".join(word() for _ in range(rng.randrange(40))) for _ in range(150)] + [None, "", " \n", "w1  W1"]
    score = learn[:30] + ["new words w1 here w2", None, ""]
    size = sum(len(t or "") for t in learn)
    monkeypatch.setattr(language_model, "WORD_SHARD", size // shards + 1)
    monkeypatch.setattr(language_model, "TRIPLE_SHARD", size // (2 * shards) + 1)
    monkeypatch.setattr(language_model, "SPLIT", 100)  # the most frequent words are spread over shards
    monkeypatch.setattr(language_model, "TRIPLES", 300)
    frame = lambda rows: spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r for r in text_scores(frame(score), train_trigrams(frame(learn))).collect()}
    words, probability = plain_model(learn)
    for context in ((b"w1", b"w1"), (None, None), (b"?", b"w2")):
        assert sum(probability(*context, w) for w in words) + probability(*context, b"?") == pytest.approx(1)
    total = sum(words.values())
    for i, text in enumerate(score):
        row = tokens(text)
        assert (got[i].n_tokens, got[i].n_known) == (len(row), sum(w in words for w in row))
        assert got[i].score == pytest.approx(sum(math.log10(probability(u, v, w)) for u, v, w in zip([None, None, *row], [None, *row], row)))
        assert got[i].base_score == pytest.approx(
            sum(math.log10((words[w] + 0.1) / (total + 0.1 * (len(words) + 1))) for w in row))


def test_sorted_hashes_return_their_rows():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**64, 5000, np.uint64)
    rows = rng.integers(1, 40, (2, 4000)).astype(np.uint64)
    held = language_model._hashed(keys[:4000], rows)
    found = language_model._look_up(held, keys, 2)
    assert (found[:, :4000] == rows).all() and not found[:, 4000:].any()


def test_no_training_text(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = train_trigrams(empty)
    rows = text_scores(spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string"), model).collect()
    assert all(math.isfinite(r.score) and r.n_known == 0 for r in rows)
    assert text_scores(empty, model).count() == 0
