"""An interpolated modified Kneser-Ney trigram model, counted in Spark.

Training makes two passes over the texts. The first counts words; a word's place
in the sorted vocabulary is its id. The second counts triples of neighbouring
words. Each task sums its own counts and sends them on to shards. A shard of
triples is chosen by the middle word, and a frequent middle word is spread over
many shards by the word before it. So a shard holds each of its contexts (the first
two words of a triple) whole, and knows every word that precedes a pair but for frequent
words, whose pairs add up over a few shards. From triples to pairs to words, each
step sends on only what the lower order needs: in how many different places a pair or word occurs.

Each shard is one file of sorted hashes with their counts. Scoring tasks map these
files into memory and look up whole batches of texts. Processes on one machine
share the mapped pages, and only pages that are looked up are read.

A hash keeps 32 bits beside its place among buckets of about 16 keys. An n-gram
that was never seen passes for a seen one about four times in a billion, at any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizregister.llm.arrays import SharedKeys, map_array, map_arrays, shard_of, write_array, write_arrays
from bizregister.llm.storage import temporary_folder
from bizregister.llm.words import U64, by_size, mix, split_words

#: Stands for the end of a text, and twice before its first word.
END = U64(0x656E64)
#: Bytes of text whose words, or triples, share a shard. A triple shard then merges some 4 million counts.
WORD_SHARD, TRIPLE_SHARD = 80_000_000, 20_000_000
#: Different words that a task gathers before it sends them on, and the words in all, so that 32 bits hold its counts.
GATHERED, COUNTED = 4_000_000, 1 << 31
#: Triples that a task gathers (12 bytes each), and the parts, by middle word, in which n-grams are sent and merged.
TRIPLES, PARTS = 6_000_000, 8
#: Occurrences of one middle word whose triples may share a shard.
SPLIT = 500_000
#: Tokens scored at once.
SCORED = 1 << 18
#: Rows coded at once.
CODED = 1 << 19
PACKED = "shard int, keys binary, counts binary"
SENT = "shard int, part int, keys binary, counts binary, n array<long>"
HISTOGRAM = "shard int, size long, n array<long>"


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, with the sums of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first, dtype=counts.dtype) if len(keys) else counts


def _counted_words(keys: Iterator[np.ndarray], shards: int) -> Iterator[pa.RecordBatch]:
    """Count the words of one task; send the counts on by shard."""
    have, counts, new, size, total = np.zeros(0, U64), np.zeros(0, np.uint32), [], 0, 0

    def merged():
        fresh, n = np.unique(np.concatenate(new), return_counts=True)
        return _sum_by_key(np.append(have, fresh), np.append(counts, n.astype(np.uint32)))

    def pack():
        edges = np.searchsorted(shard_of(have, shards), np.arange(shards + 1))
        full = np.flatnonzero(np.diff(edges))
        return pa.RecordBatch.from_arrays(
            [pa.array(full, pa.int32()),
             *(pa.array([x[edges[s]:edges[s + 1]].tobytes() for s in full], pa.binary()) for x in (have, counts))],
            ["shard", "keys", "counts"])

    for batch in keys:
        new.append(batch)
        size += len(batch)
        if size >= GATHERED // 2:
            have, counts = merged()
            new, size, total = [], 0, total + size
            if len(have) >= GATHERED or total >= COUNTED:
                yield pack()
                have, counts, total = have[:0], counts[:0], 0
    if size:
        have, counts = merged()
    yield pack()


def _planes(rows: np.ndarray) -> bytes:
    """All first bytes of a row of numbers, then all second bytes, and so on: high bytes are mostly equal and compress well."""
    return pa.compress(rows.reshape(*rows.shape, 1).view(np.uint8).transpose(0, 2, 1).tobytes(), "zstd", asbytes=True)


def _from_planes(data: bytes, rows: int, kind) -> np.ndarray:
    with pa.CompressedInputStream(pa.BufferReader(data), "zstd") as packed:
        data = packed.read()
    planes = np.frombuffer(data, np.uint8).reshape(rows, np.dtype(kind).itemsize, len(data) // (rows * np.dtype(kind).itemsize))
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(kind)[..., 0]


def _sum_rows(ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different columns of up to three rows of word ids, in order, with the sums of their rows of counts."""
    if not ids.shape[1]:
        return ids, counts
    lead = ids[0].astype(U64) << U64(32) | ids[1] if len(ids) > 1 else ids[0]
    order = np.lexsort((ids[2], lead)) if len(ids) > 2 else np.argsort(lead)
    ids, counts = ids[:, order], counts[:, order]
    first = np.flatnonzero(np.append(True, (ids[:, 1:] != ids[:, :-1]).any(axis=0)))
    return ids[:, first], np.add.reduceat(counts, first, axis=1)


def _sent(shard: np.ndarray, shards: int, ids: np.ndarray, counts: np.ndarray, to_all: bool, n=(), of: int = 0) -> pa.RecordBatch:
    """One row for each shard that gets counts, or for every shard, so that each writes its file.

    ``n`` goes with the first. ``of`` is the part that the n-grams belong to.
    """
    order = np.argsort(shard, kind="stable")
    edges = np.searchsorted(shard[order], np.arange(shards + 1).astype(shard.dtype))
    to = np.arange(shards) if to_all else np.flatnonzero(np.diff(edges))
    part = lambda rows, s: _planes(np.ascontiguousarray(rows[:, order[edges[s]:edges[s + 1]]]))
    return pa.RecordBatch.from_arrays(
        [pa.array(to, pa.int32()), pa.array([of] * len(to), pa.int32()),
         *(pa.array([part(rows, s) for s in to], pa.binary()) for rows in (ids, counts)),
         pa.array([list(n) if i == 0 else [] for i in range(len(to))], pa.list_(pa.int64()))],
        ["shard", "part", "keys", "counts", "n"])


def _received(table: pa.Table, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each part's number, its different n-grams and their counts. Only one part at a time is unpacked and sorted."""
    parts = table["part"].to_numpy()
    for part in np.unique(parts).tolist():
        rows = table.take(np.flatnonzero(parts == part))
        ids, counts = (np.concatenate([_from_planes(x.as_py(), width, kind) for x in rows[column]], axis=1)
                       for column, width, kind in (("keys", words, np.uint32), ("counts", 1, U64)))
        ids, counts = _sum_rows(ids, counts)
        yield part, ids, counts[0]


def _totals(table: pa.Table) -> np.ndarray:
    """The sum of all ``n``: how many triples have the counts 1 to 4, and how many pairs."""
    return np.sum([x for x in table["n"].to_pylist() if x] or [[0] * 8], axis=0)


def _joined(parts: list[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    """The arrays of all parts, one after the other. Empties the list, to free its memory."""
    joined = [np.concatenate(x, axis=-1) for x in zip(*parts)]
    parts.clear()
    return joined


def _coded(rows: np.ndarray) -> dict[str, np.ndarray]:
    """Columns of numbers as one-byte codes into a table of the different ones, the most frequent first.

    Few differ, since most n-grams are rare. Code 255 stands for all columns further down the table; their places
    in it are kept apart.
    """
    name = rows[0]
    for row in rows[1:]:
        name = mix(name) + row
    blocks = range(0, max(1, len(name)), CODED)
    names, one, times = _joined([(found, at + i, n) for i in blocks for found, at, n in
                                 [np.unique(name[i:i + CODED], return_index=True, return_counts=True)]])
    names, first, same = np.unique(names, return_index=True, return_inverse=True)
    one, order = one[first], np.argsort(-np.bincount(same, times, len(names)), kind="stable")
    place = np.empty(len(order), np.uint32)
    place[order] = np.arange(len(order))
    codes = np.concatenate([place[np.searchsorted(names, name[i:i + CODED])] for i in blocks])
    far = np.flatnonzero(codes >= 255)
    return {"codes": np.minimum(codes, 255).astype(np.uint8), "far": far.astype(np.uint32), "far_codes": codes[far],
            "table": rows[:, one[order]].ravel()}


def _decoded(held: dict[str, np.ndarray], at: np.ndarray, width: int) -> np.ndarray:
    """The columns at some places."""
    codes = held["codes"][at].astype(np.int64)
    far = codes == 255
    codes[far] = held["far_codes"][np.searchsorted(held["far"], at[far])]
    return held["table"].reshape(width, -1)[:, codes]


def _hashed(keys: np.ndarray, rows: np.ndarray) -> dict[str, np.ndarray]:
    """Sorted hashes with their rows of numbers. The top bits choose a bucket, the next 32 are kept."""
    order = np.argsort(keys)
    keys, bits = keys[order], max(1, (len(keys) // 16).bit_length())
    starts = np.searchsorted(keys, np.arange(1 << bits, dtype=U64) << U64(64 - bits))
    return {"starts": np.append(starts, len(keys)).astype(np.uint32),
            "rest": (keys << U64(bits) >> U64(32)).astype(np.uint32)} | _coded(rows[:, order])


def _look_up(held: dict[str, np.ndarray], keys: np.ndarray, width: int) -> np.ndarray:
    """The rows of numbers of the keys; zeros for keys that aren't there."""
    starts, rest = held["starts"], held["rest"]
    out = np.zeros((width, len(keys)), np.int64)
    if not len(rest):
        return out
    bits = (len(starts) - 1).bit_length() - 1
    bucket = (keys >> U64(64 - bits)).astype(np.int64)
    want = (keys << U64(bits) >> U64(32)).astype(np.uint32)
    low, past = starts[bucket].astype(np.int64), starts[bucket + 1].astype(np.int64)
    high = past.copy()
    while (low < high).any():
        middle = (low + high) >> 1
        less = (rest[np.minimum(middle, len(rest) - 1)] < want) & (low < high)
        high = np.where(less | (low >= high), high, middle)
        low = np.where(less, middle + 1, low)
    at = np.minimum(low, len(rest) - 1)
    found = (low < past) & (rest[at] == want)
    out[:, found] = _decoded(held, at[found], width)
    return out


def _tokens(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text closed by END, and where each text ends."""
    words = split_words(part["text"], fold_case=True)
    ends = words.offsets[1:] + np.arange(part.num_rows)
    tokens = np.full(len(words.hashes) + part.num_rows, END)
    inner = np.ones(len(tokens), bool)
    inner[ends] = False
    tokens[inner] = words.hashes
    return tokens, ends


def _triples(ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each token the one before it, the one before that, and itself, as rows of 32-bit ids."""
    ids = ids.astype(np.uint32)  # the unknown word, -1, gets the largest number, which no known word has
    middle = np.append(ids[ends[-1:]], ids[:-1])
    first = np.append(ids[ends[-1:]], middle[:-1])
    first[np.append(0, ends[:-1] + 1)] = ids[ends[-1]]
    return np.stack([middle, first, ids])


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(a.astype(U64) << U64(32) | b)


def _triple(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(context ^ mix(word.astype(U64) + U64(1)))


@dataclass(frozen=True)
class TrigramModel:
    """Where the files are, and the few totals that belong to them."""

    folder: str
    word_starts: tuple[int, ...]
    shards: int
    tokens: int
    #: For words, pairs and triples: what is taken from a count of 0, 1, 2, and 3 or more.
    discounts: tuple[tuple[float, ...], ...] = ((0.0,) * 4,) * 3
    pairs: int = 0
    spread: float = 1.0
    _open: dict = field(default_factory=dict, repr=False, compare=False)

    @property
    def words(self) -> int:
        return self.word_starts[-1]

    def __getstate__(self):
        return self.__dict__ | {"_open": {}}

    def _mapped(self, name: str, open_it):
        if name not in self._open:
            self._open[name] = open_it()
        return self._open[name]

    def word_ids(self, hashes: np.ndarray) -> np.ndarray:
        """Places of the words in the sorted vocabulary; -1 for unknown ones."""
        ids = np.full(len(hashes), -1, np.int64)
        keys = self._mapped("words", lambda: SharedKeys(self.folder, "words", len(self.word_starts) - 1))
        for s, rows, at in keys.find(hashes):
            ids[rows] = at + self.word_starts[s]
        return ids

    def _by_word_shard(self, ids: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        shard = np.where(ids < self.words, np.searchsorted(self.word_starts, ids, "right") - 1, -1)
        for s in np.unique(shard[shard >= 0]).tolist():
            rows = np.flatnonzero(shard == s)
            yield s, rows, ids[rows].astype(np.int64) - self.word_starts[s]

    def word_counts(self, ids: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(ids), U64)
        for s, rows, at in self._by_word_shard(ids):
            counts[rows] = self._mapped(f"counts-{s}", lambda: map_array(self.folder, f"words-{s}.counts", U64))[at]
        return counts

    def word_stats(self, ids: np.ndarray) -> np.ndarray:
        """Rows: different words before each word; places of all its pairs; its followers with one, two and more places."""
        stats = np.zeros((5, len(ids)), np.int64)
        for s, rows, at in self._by_word_shard(ids):
            held = self._mapped(f"stats-{s}", lambda: map_arrays(self.folder, f"stats-{s}"))
            stats[:, rows] = _decoded(held, at, 5)
        return stats

    def context_shard(self, first: np.ndarray, middle: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Shard of the triples that begin with two words; ``counts`` are those of the middle word."""
        return _pair(middle, mix(first.astype(U64)) % (counts // U64(SPLIT) + U64(1))) % U64(self.shards)

    def _find(self, name: str, shard: np.ndarray, keys: np.ndarray, width: int = 1) -> np.ndarray:
        out = np.zeros((width, len(keys)), np.int64)
        if self.words:
            order = np.argsort(shard, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
                file = f"{name}-{shard[rows[0]]}"
                out[:, rows] = _look_up(self._mapped(file, lambda: map_arrays(self.folder, file)), keys[rows], width)
        return out

    def probabilities(self, triples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each token after the two before it, and its training count."""
        middle, first, word = triples
        different, which = np.unique(triples[[0, 2]], return_inverse=True)
        before, last = which.reshape(2, -1)
        counts, stats = self.word_counts(different), self.word_stats(different)
        for_words, for_pairs, for_triples = map(np.array, self.discounts)
        left = lambda n, discounts: n - discounts[np.minimum(n, 3)]

        alone = left(stats[0], for_words) / max(1, self.pairs) + self.spread / (self.words + 1)  # one share is for all unknown words
        places = stats[1]
        held = np.where(places > 0, for_pairs[1:] @ stats[2:] / np.maximum(places, 1), 1.0)
        keys = _pair(middle, word)
        seen = np.where(places[before] > 0, self._find("pairs", keys % U64(self.shards), keys)[0], 0)
        after_one = left(seen, for_pairs) / np.maximum(places[before], 1) + held[before] * alone[last]

        shard, context = self.context_shard(first, middle, counts[before]), _pair(first, middle)
        total, *followers = self._find("contexts", shard, context, 4)
        held = np.where(total > 0, for_triples[1:] @ np.array(followers) / np.maximum(total, 1), 1.0)
        seen = np.where(total > 0, self._find("triples", shard, _triple(context, word))[0], 0)
        return left(seen, for_triples) / np.maximum(total, 1) + held * after_one, counts[last]


def _discounts(n: np.ndarray) -> tuple[float, ...]:
    """Modified Kneser-Ney discounts for counts 0, 1, 2 and 3 or more, from how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = np.maximum(n, 1).astype(float)
    y = n1 / (n1 + 2 * n2)
    found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return (0.0, *(min(max(d, 0.1), k - 0.1) for k, d in enumerate(found, 1)))


def _histogram(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4, how many there are, and their sum."""
    return [*(int((counts == k).sum()) for k in range(1, 5)), int((counts > 0).sum()), int(counts.sum(dtype=np.int64))]


def _followers(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of n-grams: the sum of their counts, and how many counts are 1, 2, and more."""
    if not len(starts):
        return np.zeros((4, 0), U64)
    return np.stack([np.add.reduceat(x, starts, dtype=U64) for x in (counts, counts == 1, counts == 2, counts > 2)])


def train_trigrams(docs: DataFrame, text_col: str = "text") -> TrigramModel:
    """Count all texts and write the model to the shared folder. A null text is an empty one."""
    texts = docs.select(F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    word_shards, shards = 1 + size // WORD_SHARD, 1 + size // TRIPLE_SHARD
    folder = temporary_folder(docs.sparkSession, "trigrams")

    def count_words(batches):
        return _counted_words((_tokens(p)[0] for b in batches for p in by_size(b, "text")), word_shards)

    def merge_words(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        keys, counts = _sum_by_key(np.frombuffer(b"".join(table["keys"].to_pylist()), U64),
                                   np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint32).astype(U64))
        write_array(folder, f"words-{shard}.keys", keys)
        write_array(folder, f"words-{shard}.counts", counts)
        return pa.table({"shard": pa.array([shard], pa.int32()), "size": [len(keys)], "n": [_histogram(counts)]})

    merged = {r.shard: r for r in texts.mapInArrow(count_words, PACKED).groupBy("shard")
              .applyInArrow(merge_words, HISTOGRAM).collect()}
    sizes = [merged[s].size if s in merged else 0 for s in range(word_shards)]
    if sum(sizes) >= 1 << 32:
        raise OverflowError("a model holds fewer than 2**32 different words; leave out rare ones first")
    for s in set(range(word_shards)) - merged.keys():
        write_array(folder, f"words-{s}.keys", np.zeros(0, U64))
    draft = TrigramModel(folder, tuple(np.append(0, np.cumsum(sizes)).tolist()), shards,
                         sum(r.n[5] for r in merged.values()))

    def count_triples(batches):
        def packed(rows: list[np.ndarray], to_all: bool) -> Iterator[pa.RecordBatch]:
            for part in range(PARTS):  # by middle word, so that few triples are sorted at once
                ids = np.concatenate([np.zeros((3, 0), np.uint32), *(r[:, r[0] % PARTS == part] for r in rows)], axis=1)
                ids, counts = _sum_rows(ids, np.ones((1, ids.shape[1]), U64))
                shard = draft.context_shard(ids[1], ids[0], draft.word_counts(ids[0]))
                yield _sent(shard, shards, ids, counts, to_all and part == 0, of=part)

        rows, size = [], 0
        for part in (p for b in batches for p in by_size(b, "text", 1 << 22)):
            tokens, ends = _tokens(part)
            rows.append(_triples(draft.word_ids(tokens), ends))
            size += len(tokens)
            if size >= TRIPLES:
                yield from packed(rows, False)
                rows, size = [], 0
        yield from packed(rows, TaskContext.get().partitionId() == 0)

    def merge_triples(table: pa.Table) -> pa.Table:
        shard, contexts, triples, sent = table["shard"][0].as_py(), [], [], []
        for part, ids, counts in _received(table, 3):
            middle, first, word = ids
            starts = np.flatnonzero(np.append(True, (ids[:2, 1:] != ids[:2, :-1]).any(axis=0))[:len(word)])
            context = _pair(first, middle)
            contexts.append((context[starts], _followers(starts, counts)))
            triples.append((_triple(context, word), counts[None]))
            pairs, places = _sum_rows(ids[[0, 2]], np.ones((1, len(word)), U64))
            sent.append(_sent(_pair(*pairs) % U64(shards), shards, pairs, places, shard == 0 and not sent,
                              _histogram(counts)[:4] + [0] * 4, part))
        write_arrays(folder, f"contexts-{shard}", _hashed(*_joined(contexts)))
        write_arrays(folder, f"triples-{shard}", _hashed(*_joined(triples)))
        return pa.Table.from_batches(sent)

    def merge_pairs(table: pa.Table) -> pa.Table:
        shard, pairs, words, n = table["shard"][0].as_py(), [], [], _totals(table)
        for _, ids, places in _received(table, 2):
            pairs.append((_pair(*ids), places[None]))
            starts = np.flatnonzero(np.append(True, ids[0, 1:] != ids[0, :-1])[:len(places)])
            used, before = np.unique(ids[1], return_counts=True)
            stats = np.zeros((5, len(used) + len(starts)), U64)
            stats[0, :len(used)], stats[1:, len(used):] = before, _followers(starts, places)
            words.append((np.append(used, ids[0, starts])[None], stats))
            n[4:] += _histogram(places)[:4]
        write_arrays(folder, f"pairs-{shard}", _hashed(*_joined(pairs)))
        words, stats = _sum_rows(*_joined(words))
        return pa.Table.from_batches([_sent(
            np.searchsorted(draft.word_starts, words[0], "right") - 1, word_shards, words, stats, shard == 0, n)])

    def merge_stats(table: pa.Table) -> pa.Table:
        shard, n = table["shard"][0].as_py(), _totals(table)
        stats = np.zeros((5, sizes[shard]), U64)
        for keys, counts in zip(table["keys"], table["counts"]):  # each names a word once
            at = _from_planes(keys.as_py(), 1, np.uint32)[0].astype(np.int64) - draft.word_starts[shard]
            stats[:, at] += _from_planes(counts.as_py(), 5, U64)
        write_arrays(folder, f"stats-{shard}", _coded(stats))
        return pa.table({"shard": pa.array([shard], pa.int32()), "size": [sizes[shard]],
                         "n": [_histogram(stats[0]) + n.tolist()]})

    totals = np.sum([r.n for r in texts.mapInArrow(count_triples, SENT).groupBy("shard")
                     .applyInArrow(merge_triples, SENT).groupBy("shard")
                     .applyInArrow(merge_pairs, SENT).groupBy("shard")
                     .applyInArrow(merge_stats, HISTOGRAM).collect()] or [[0] * 14], axis=0)
    words, pairs = totals[:6], int(totals[5])
    discounts = tuple(_discounts(n) for n in (words[:4], totals[10:], totals[6:10]))
    taken = np.dot(discounts[0][1:], [words[0], words[1], words[4] - words[0] - words[1]])
    return TrigramModel(folder, draft.word_starts, shards, draft.tokens, discounts, pairs,
                        float(taken) / pairs if pairs else 1.0)


@cache
def _loaded(model: TrigramModel) -> TrigramModel:
    """One copy of the mapped arrays for all tasks of a worker process."""
    return model


def text_scores(docs: DataFrame, model: TrigramModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text with its end.

    Returns one row per input row: the id, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``score`` (log10 probability of the
    text), ``perplexity`` (per token), and ``base_score``, the log10
    probability under single-word frequencies with 0.1 added to each count. A
    null text is an empty one: just its end.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def rows(batches):
        known = _loaded(model)
        for part in (p for b in batches for p in by_size(b, "text", 1 << 22)):
            tokens, ends = _tokens(part)
            triples = _triples(known.word_ids(tokens), ends)
            found = [known.probabilities(triples[:, i:i + SCORED]) for i in range(0, len(tokens), SCORED)]
            chances, counts = (np.concatenate(x) for x in zip(*found))
            starts = np.append(0, ends[:-1] + 1)
            base = np.log10((counts + 0.1) / (known.tokens + 0.1 * (known.words + 1)))
            total = lambda x: np.add.reduceat(x, starts)
            score, n = total(np.log10(chances)), ends - starts + 1
            yield pa.RecordBatch.from_arrays(
                [part["id"], *map(pa.array, (n, total((counts > 0).astype(np.int64)), score, 10 ** (-score / n), total(base)))],
                ["id", "n_tokens", "n_known", "score", "perplexity", "base_score"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        rows, f"id {kind}, n_tokens long, n_known long, score double, perplexity double, base_score double"
    ).withColumnRenamed("id", id_col)
