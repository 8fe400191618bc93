"""Near-duplicate documents by SimHash fingerprints and anchor points.

A fingerprint has 64 bits; two documents are linked if theirs differ in at
most ``distance`` bits. The code words of a covering code serve as anchors:
every fingerprint has a *home* anchor within the code's covering radius, and
goes as a replica to every anchor within that radius plus the distance. The
home of one fingerprint of a linked pair is then always among the replicas'
anchors of the other, so only fingerprints at the same anchor are compared.

The code joins perfect codes over separate bits of the fingerprint. A perfect
code of radius r has exactly one code word within r of any word, and the code
words around a word follow from the word's remainder alone, so a small table
gives all anchors without search. The distance is spent over the codes
together: going e bits beyond the radius in one leaves distance - e for the
others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizregister.llm.components import components
from bizregister.llm.storage import materialise
from bizregister.llm.words import by_size

#: Perfect binary codes: length, generator polynomial, covering radius.
GOLAY, HAMMING = (23, 0b101011100011, 3), (15, 0b10011, 1)
#: 2**24 anchors, about 60 replicas at distance 2. Beyond a billion different
#: fingerprints add HAMMING: 2**35 anchors, about 150 replicas.
CODES = (GOLAY, GOLAY)
#: Fingerprints at home on one anchor that are compared one by one.
CROWD = 64


def _fingerprint_rows(shingle: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for batch in batches:
            for part in by_size(batch, "text"):
                prints = np.zeros(part.num_rows, np.uint64)
                for i, text in enumerate(part["text"].to_pylist()):
                    words = (text or "").encode().lower().split()  # bytes: lower-cases A-Z only
                    if not words:
                        continue
                    size = min(shingle, len(words))
                    shingles = map(b" ".join, zip(*(words[k:] for k in range(size))))
                    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64, len(words) - size + 1)
                    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                    most = np.ones(len(hashes), np.float32) @ bits > len(hashes) / 2 \
                        if len(hashes) < 1 << 20 else bits.sum(axis=0) > len(hashes) / 2
                    prints[i] = np.packbits(most, bitorder="little").view(np.uint64)[0]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(prints.view(np.int64))], ["id", "print"])
    return rows


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """The 64-bit SimHash of each text as a long in ``print``, beside its ``id``.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case; shingles are ``shingle`` words joined by a space, repeats included (a
    shorter text is one shingle). A bit is set if it is set in over half of the
    shingles' XXH64 hashes (seed 42). Null and empty texts give 0.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_fingerprint_rows(shingle), f"id {texts.schema['id'].dataType.simpleString()}, print long")


def _remainders(words: np.ndarray, length: int, generator: int) -> np.ndarray:
    """Remainders of binary polynomials; code words have remainder 0."""
    degree = generator.bit_length() - 1
    words = words.copy()
    for bit in range(length - 1, degree - 1, -1):
        words ^= ((words >> bit) & 1) * (generator << (bit - degree))
    return words


@cache
def _steps(length: int, generator: int, radius: int, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each excess over the radius: the steps from a word to code words, and where each remainder's begin."""
    words = np.arange(1 << length)
    weights = np.bitwise_count(words)
    out = []
    for excess in range(distance + 1):
        near = words[weights == radius + excess] if excess else words[weights <= radius]
        left = _remainders(near, length, generator)
        order = np.argsort(left, kind="stable")
        out.append((near[order], np.searchsorted(left[order], np.arange((1 << (generator.bit_length() - 1)) + 1))))
    return out


def anchors(prints: np.ndarray, distance: int, codes=CODES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of the fingerprint, anchor, and whether it is the home, for every anchor of each fingerprint."""
    row, anchor, excess, shift = np.arange(len(prints)), np.zeros(len(prints), np.int64), np.zeros(len(prints), int), 0
    for length, generator, radius in codes:
        part = (prints >> np.uint64(shift)).astype(np.int64) & ((1 << length) - 1)
        left = _remainders(part, length, generator)
        found = []
        for more, (steps, begins) in enumerate(_steps(length, generator, radius, distance)):
            ok = np.flatnonzero(excess + more <= distance)
            first, past = begins[left[row[ok]]], begins[left[row[ok]] + 1]
            source = np.repeat(ok, past - first)
            within = np.arange(len(source)) - np.repeat(np.cumsum(past - first) - (past - first), past - first)
            word = part[row[source]] ^ steps[np.repeat(first, past - first) + within]
            found.append((row[source], anchor[source] | (word << shift), excess[source] + more))
        row, anchor, excess = (np.concatenate(x) for x in zip(*found))
        shift += length
    return row, anchor, excess == 0


def _anchor_rows(distance: int, codes):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 5_000) for i in range(0, batch.num_rows, 5_000)):
                row, anchor, home = anchors(part["print"].to_numpy().view(np.uint64), distance, codes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(home), part["print"].take(pa.array(row)), part["node"].take(pa.array(row))],
                    ["anchor", "home", "print", "node"])
    return rows


def links(nodes: DataFrame, distance: int = 2, codes=CODES, crowd: int = CROWD) -> DataFrame:
    """Links ``a``, ``b`` between ``node`` values whose ``print`` differs in at most ``distance`` bits.

    ``nodes`` holds different fingerprints. Where more than ``crowd`` of them
    are at home on one anchor, comparing each with each would grow with the
    square of the crowd. There every fingerprint is joined by way of all words
    at most one bit from it: two fingerprints share such a word exactly if they
    differ in two bits or fewer, and no word has more than 65 of them. The
    links then lead to the smallest of those, which gives the same components.
    For a distance of 1 only words that are fingerprints themselves count, and
    the links lead to those.

    Spark takes the replicas for as small as the fingerprints that they are made
    from and would broadcast them, so the join on anchors is told to sort and merge.
    """
    if distance == 0:  # different fingerprints have no links
        return nodes.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    node = nodes.schema["node"].dataType.simpleString()
    spread = nodes.mapInArrow(_anchor_rows(distance, codes), f"anchor long, home boolean, print long, node {node}")
    if distance > 2:
        crowded = None
        homes = spread.where("home")
    else:
        sizes = spread.where("home").groupBy("anchor").agg(F.count("*").alias("size"))
        crowded = materialise(sizes.where(F.col("size") > crowd).select("anchor"), "crowded")
        homes = spread.where("home").join(crowded, "anchor", "left_anti")
    found = (homes.select("anchor", F.col("print").alias("x"), F.col("node").alias("a"))
             .join(spread.select("anchor", F.col("print").alias("y"), F.col("node").alias("b")).hint("merge"), "anchor")
             .where((F.col("x") < F.col("y")) & (F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= distance))
             .select("a", "b"))
    if crowded is None or crowded.isEmpty():
        return found
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(64)))
    own = F.max(F.when(F.col("flip") == 0, F.col("node"))).alias("own")
    between = (spread.join(crowded, "anchor", "left_semi").select("print", "node").distinct()
               .select("node", F.explode(flips).alias("flip"), "print")
               .groupBy(F.col("print").bitwiseXOR(F.col("flip")).alias("word"))
               .agg(F.collect_set("node").alias("nodes"), *([own] if distance == 1 else [])).where("size(nodes) > 1"))
    centre = F.array_min("nodes")
    if distance == 1:
        between, centre = between.where("own is not null"), F.col("own")
    return found.union(between.select(centre.alias("a"), F.explode("nodes").alias("b")).where("a != b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    distance: int = 2, codes=CODES, crowd: int = CROWD) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id that can be reached over links of at most
    ``distance`` differing bits, the document's own included. Null and empty
    texts have fingerprint 0 and are linked like any other. A row without an
    id takes its group from the others, and has none if there are no others.

    Fingerprints and groups grow with the documents, so they are joined by
    sorting and never pass through the driver.
    """
    prints = materialise(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    nodes = materialise(prints.where("id is not null").groupBy("print").agg(F.min("id").alias("node")), "nodes")
    groups = components(links(nodes, distance, codes, crowd))
    labels = (nodes.join(groups.hint("merge"), "node", "left")
              .select("print", F.coalesce("component", "node").alias("component_id")))
    return (prints.join(materialise(labels, "groups").hint("merge"), "print", "left")
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    "component_id"))
