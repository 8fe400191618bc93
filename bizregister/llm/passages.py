"""Removal of long passages that repeat across documents.

The words of all documents form a de Bruijn graph: every window of ``window``
consecutive words is an edge between its first and its last ``window - 1``
words. Consecutive windows that share their smallest inner run of words (the
minimizer) are one path, so a path takes one row in place of up to ``window``.

1. Paths with the same words compact into one through a join on their hash;
   the document with the smallest id is the path's source, and every later
   copy of the path is a repeat.
2. Only where two different paths hold the same minimizer can they share some
   of their windows: there the graph branches. Those paths, repeats aside, are
   opened into their windows, which are compared in the same way.
3. Each repeat is kept as source coordinates (document, first word, last
   word), checked with a second hash. Coordinates of one document merge into
   the spans that are cut from its text.

Work and storage are in proportion to the text. No step builds pairs of
documents, and repeated windows are reduced to one row per source before they
are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizregister.llm.arrays import SharedKeys, share_keys
from bizregister.llm.storage import materialise
from bizregister.llm.words import BASE_INVERSE, U64, by_size, mix, powers, prefix_sums, split_words

WINDOW = 50
#: Words in a minimizer. Longer ones meet by chance less often, shorter ones give longer paths.
MINIMIZER = 16


class _Paths(NamedTuple):
    """Paths of a batch of texts; ``edges`` and ``checks`` are two hashes of every window."""

    text: np.ndarray
    at: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    minimizer: np.ndarray
    key: np.ndarray
    proof: np.ndarray
    edges: np.ndarray
    checks: np.ndarray


def _paths(texts: pa.Array, window: int, minimizer: int) -> _Paths:
    words = split_words(texts)
    n, counts = len(words.hashes), np.diff(words.offsets)
    if not len(counts) or counts.max() < window:
        none, no_hash = np.zeros(0, np.int64), np.zeros(0, U64)
        return _Paths(none, none, none, none, no_hash, no_hash, no_hash, no_hash, no_hash)
    sums, proofs, down = prefix_sums(words.hashes), prefix_sums(mix(words.hashes + U64(1))), powers(BASE_INVERSE, n)
    run = lambda sums, first, past: mix((sums[past] - sums[first]) * down[first] + (past - first).astype(U64))
    starts, inner = np.arange(n - window + 1), np.arange(n - minimizer + 1)
    smallest = run(sums, inner, inner + minimizer)
    width, most = 1, window - minimizer + 1
    while width < most:  # the minimum over `width` runs, widened until it spans a window
        step = min(width, most - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    text = np.repeat(np.arange(len(counts)), counts)
    whole = text[starts] == text[starts + window - 1]
    begins = whole.copy()
    begins[1:] &= ~whole[:-1] | (smallest[1:] != smallest[:-1])
    at = np.flatnonzero(begins)
    past = np.minimum(np.append(at[1:], len(starts)), words.offsets[text[at] + 1] - window + 1)
    return _Paths(text[at], at, at - words.offsets[text[at]], past - at, smallest[at],
                  run(sums, at, past + window - 1), run(proofs, at, past + window - 1),
                  run(sums, starts, starts + window), run(proofs, starts, starts + window))


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _path_rows(window: int, minimizer: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch, "text"):
                p = _paths(part["text"], window, minimizer)
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(p.text)), pa.array(p.first), pa.array(p.windows),
                     _signed(p.minimizer), _signed(p.key), _signed(p.proof)],
                    ["id", "first", "windows", "minimizer", "key", "proof"])
    return rows


def _window_rows(window: int, minimizer: int, branching: SharedKeys, repeated: SharedKeys):
    """One row for each window of the paths that branch and aren't repeats."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch, "text"):
                p = _paths(part["text"], window, minimizer)
                opened = np.flatnonzero(branching.contains(p.minimizer))
                names = p.key[opened] ^ part["id_hash"].to_numpy().view(U64)[p.text[opened]]
                opened = opened[~repeated.contains(names)]
                path = np.repeat(opened, p.windows[opened])
                past = np.cumsum(p.windows[opened])
                within = np.arange(len(path)) - np.repeat(past - p.windows[opened], p.windows[opened])
                at = p.at[path] + within
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(p.text[path])), pa.array(p.first[path] + within),
                     pa.array(np.ones(len(path), np.int64)), _signed(p.edges[at]), _signed(p.checks[at])],
                    ["id", "first", "windows", "key", "proof"])
    return rows


def _repeats(rows: DataFrame) -> DataFrame:
    """Rows whose key stands in a document with a smaller id too."""
    sources = (rows.groupBy("key").agg(F.min(F.struct("id", "proof")).alias("source"), F.max("id").alias("latest"))
               .where("latest > source.id"))
    return (rows.join(sources, "key").where("id > source.id and proof = source.proof")
            .select("id", "first", "windows", "key"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      window: int = WINDOW, minimizer: int = MINIMIZER) -> DataFrame:
    """Runs of windows that also start in a document with a smaller id.

    Returns ``id``, ``first`` (the first word, from 0) and ``windows`` (how many
    consecutive windows repeat). Texts that are null or shorter than the window
    have none; rows without an id neither have repeats nor serve as a source.
    """
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("id_hash"))
    kind = texts.schema["id"].dataType.simpleString()
    paths = materialise(texts.select("id", "text").mapInArrow(
        _path_rows(window, minimizer),
        f"id {kind}, first long, windows long, minimizer long, key long, proof long"), "paths")
    repeats = materialise(_repeats(paths.drop("minimizer")), "repeats")
    branches = (paths.groupBy("minimizer").agg(F.min("key").alias("one"), F.max("key").alias("other"))
                .where("one != other").select("minimizer"))
    windows = materialise(texts.mapInArrow(
        _window_rows(window, minimizer, share_keys(branches, "branches"),
                     share_keys(repeats.select(F.col("key").bitwiseXOR(F.xxhash64("id"))), "repeated")),
        f"id {kind}, first long, windows long, key long, proof long"), "windows")
    return repeats.union(_repeats(windows)).drop("key")


def _cut(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch, "text"):
                kept, total, removed = [], [], []
                for text, spans in zip(part["text"].to_pylist(), part["spans"].to_pylist()):
                    words = (text or "").encode().split()
                    total.append(len(words))
                    if spans:
                        first, windows = np.array([(s["first"], s["windows"]) for s in spans]).T
                        gone = np.zeros(len(words) + 1, np.int64)
                        np.add.at(gone, np.minimum(first, len(words)), 1)
                        np.add.at(gone, np.minimum(first + windows + window - 1, len(words)), -1)
                        words = [w for w, covered in zip(words, np.cumsum(gone)) if not covered]
                    removed.append(total[-1] - len(words))
                    kept.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()),
                     pa.array(removed, pa.int64())], ["id", "kept_text", "n_words", "n_removed"])
    return rows


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW, **options) -> DataFrame:
    """Cut every word that lies in a repeated window of ``window`` words.

    A window repeats if the same words also start in a document with a smaller
    id; all windows are judged on the input. Returns one row per input row:
    the id, ``kept_text`` (the words that stay, joined by one space),
    ``n_words`` and ``n_removed``. A null text has no words. Copies of a row
    are cut alike; ids must otherwise be unique, since texts that share one are
    cut at each other's places.
    """
    spans = (repeated_passages(docs, id_col, text_col, window, **options)
             .groupBy("id").agg(F.collect_list(F.struct("first", "windows")).alias("spans")))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return (texts.join(spans, "id", "left")
            .mapInArrow(_cut(window), f"id {id_type}, kept_text string, n_words long, n_removed long")
            .withColumnRenamed("id", id_col))
