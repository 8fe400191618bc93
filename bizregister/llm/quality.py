"""A quality classifier on supervised subword embeddings.

Every word, every pair of neighbouring words and every character n-gram within
a word has a learned vector, found by its hash. A pair's hash combines those of
its words so that a repeated word always gives the same pair. A document is the average of all of its vectors, and a
softmax over a linear layer gives its quality. Training is stochastic gradient
descent in numpy on a bounded sample of labelled documents; scoring reads
every document whole.

Since a document's vector is an average, a trained model gives each hash one
number (its vector times the output layer), and a score is the average of
those numbers. That is exact, and makes scoring a table lookup.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizregister.llm.words import BASE_INVERSE, SPACES, U64, by_size, mix, powers, prefix_sums, split_words

BITS = 16
#: Characters are UTF-8 bytes; a gram may begin or end with the space around its word.
GRAMS = (3, 4)
#: Labelled documents to learn from. Each takes at most 6 * 2**BITS bytes on the driver, mostly far less.
SAMPLE = 4_000


def features(texts: pa.Array, bits: int = BITS, grams=GRAMS) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all words and grams, text by text, and where each text's begin."""
    down = U64(64 - bits)
    words = split_words(texts)
    pairs = mix(words.hashes[1:] ^ words.hashes[:-1])
    inside = np.ones(len(pairs), bool)
    inside[words.offsets[(words.offsets > 0) & (words.offsets < len(words.hashes))] - 1] = False
    found = [words.hashes >> down, pairs[inside] >> down]
    at = [words.offsets, np.append(0, np.cumsum(inside))[np.clip(words.offsets, 0, len(pairs))]]
    lengths = np.zeros(len(texts) + 1, np.int64)
    values = texts.to_pylist()
    joined = b" " + b" ".join((t or "").encode() for t in values) + b" "
    lengths[1:] = [len((t or "").encode()) + 1 for t in values]
    data, starts = np.frombuffer(joined, np.uint8), np.cumsum(lengths)
    space = SPACES[data]
    sums = prefix_sums(mix(np.where(space, 0, data).astype(U64) + U64(1)))
    spaces = np.append(0, np.cumsum(space))
    factors = powers(BASE_INVERSE, len(data))
    for n in grams:
        i = np.arange(max(0, len(data) - n + 1))
        i = i[spaces[i + n - 1] == spaces[i + 1]]  # no space inside
        found.append(mix((sums[i + n] - sums[i]) * factors[i] + U64(n)) >> down)
        at.append(np.searchsorted(i, starts))
    counts = np.array([np.diff(a) for a in at])
    begins = np.append(0, np.cumsum(counts.sum(axis=0)))
    out = np.empty(begins[-1], np.int32)
    place = begins[:-1].copy()
    for values, offsets, count in zip(found, at, counts):
        values = values[offsets[0]:offsets[-1]]
        out[np.repeat(place - np.cumsum(count) + count, count) + np.arange(len(values))] = values
        place += count
    return out, begins


class Model(NamedTuple):
    """``weights``: the log-odds of the label 1 that each hash bucket brings to the average."""

    weights: np.ndarray

    def score(self, buckets: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for each text."""
        sums = np.append(0, np.cumsum(self.weights[buckets], dtype=np.float64))[begins]
        return 1 / (1 + np.exp(-(np.diff(sums) / np.maximum(1, np.diff(begins)))))


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, bits: int = BITS, size: int = 12,
          epochs: int = 12, rate: float = 0.5, seed: int = 7) -> Model:
    """Learn vectors and output layer from (buckets, shares) of each document and its 0/1 label."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (1 << bits, size)).astype(np.float32)
    layer = np.zeros((size, 2), np.float32)
    steps = max(1, epochs * len(bags))
    for step, i in enumerate(i for _ in range(epochs) for i in rng.permutation(len(bags))):
        buckets, shares = bags[i]
        hidden = shares @ vectors[buckets]
        odds = hidden @ layer
        error = np.exp(odds - odds.max())
        error /= error.sum()
        error[int(labels[i])] -= 1
        error *= rate * (1 - step / steps)
        back = layer @ error
        layer -= np.outer(hidden, error)
        # A share is a small part of the average; scaled by the vectors' number, rare and common ones learn alike.
        vectors[buckets] -= np.outer(shares * min(len(shares), 200), back)
    return Model((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32))


def _bag_rows(bits: int, grams):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch, "text"):
                found, begins = features(part["text"], bits, grams)
                bags = [np.unique(found[a:b], return_counts=True) for a, b in zip(begins[:-1], begins[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part["label"], pa.array([b.astype("<i4").tobytes() for b, _ in bags], pa.binary()),
                     pa.array([(c / max(1, c.sum())).astype("<f4").tobytes() for _, c in bags], pa.binary())],
                    ["label", "buckets", "shares"])
    return rows


def fit(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
        sample: int = SAMPLE, bits: int = BITS, grams=GRAMS) -> Model:
    """Learn from ``sample`` labelled documents, those whose ids have the smallest hashes.

    Rows with a null label or id are left out. Without any labelled document
    every score is one half.
    """
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna()
              .orderBy(F.xxhash64("id"), "id", "label").limit(sample))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), "id").select("id", F.col("label").cast("int").alias("label"), "text")
            .mapInArrow(_bag_rows(bits, grams), "label int, buckets binary, shares binary").toArrow())
    bags = [(np.frombuffer(b, "<i4"), np.frombuffer(s, "<f4"))
            for b, s in zip(rows["buckets"].to_pylist(), rows["shares"].to_pylist())]
    label = rows["label"].to_numpy()
    order = sorted(range(len(bags)), key=lambda i: (label[i], bags[i][0].tobytes()))  # whatever order Spark returns
    return train([bags[i] for i in order], label[order], bits)


def quality_score(text: Column, model: Model, bits: int = BITS, grams=GRAMS) -> Column:
    """Score of a whole text, from 0 to 1. Null and empty texts have no features and score one half."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = by_size(pa.RecordBatch.from_arrays([texts], ["text"]), "text", 1 << 20)
        return pa.array(np.concatenate([np.zeros(0), *(model.score(*features(p["text"], bits, grams)) for p in parts)]))
    return score(text)


def quality_scores(docs: DataFrame, model: Model, threshold: float = 0.3, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``score`` and ``predicted`` (1 from ``threshold`` on)."""
    return (docs.select(id_col, quality_score(F.col(text_col), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
