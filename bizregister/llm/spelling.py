"""Spelling variants: words of a corpus that are one edit from a far more common word.

The vocabulary is kept as one sorted list that holds every word forwards and
backwards. Two words one edit apart share their first or their last half, so
one of the two directions has them close together: a word only searches the
stretch of the list after it that starts with its own first half. The list is cut into
shards of equal size, and a stretch that is long because its prefix is common
is searched shard by shard.

Within a shard the edit matrix of a word against the listed words is filled
row by row, three cells wide. A listed word reuses the rows of the letters that
it shares with the one before it, and all words that share a beginning with
more than one edit are skipped at once.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizregister.llm.storage import materialise
from bizregister.llm.words import by_size

LETTERS = re.compile(r"[A-Za-zÀ-ÿ]+")
NO_LETTER = re.compile(r"[^A-Za-zÀ-ÿ]")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})
#: Characters of a text whose words are listed at once.
STRETCH = 1 << 20
#: Distinct words that a task counts before it hands them on.
COUNTED = 1 << 19
#: Entries of one shard of the sorted list.
SHARD = 20_000
FORWARDS, BACKWARDS, LAST = ">", "<", "\U0010FFFF"


def letter_runs(text: str) -> Iterator[list[str]]:
    """The maximal runs of letters of a text, a stretch at a time; no run is cut."""
    at = 0
    while at < len(text):
        gap = NO_LETTER.search(text, at + STRETCH) if len(text) - at > STRETCH else None
        end = gap.start() if gap else len(text)
        yield LETTERS.findall(text, at, end)
        at = end


def word_counts(docs: DataFrame, min_length: int) -> DataFrame:
    """Occurrences ``n`` of each lower-cased ``word`` of at least ``min_length`` letters."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def counted() -> pa.RecordBatch:
            words = [(w.translate(LOWER), n) for w, n in counts.items() if len(w) >= min_length]
            counts.clear()
            return pa.record_batch({"word": pa.array([w for w, _ in words], pa.string()),
                                    "n": pa.array([n for _, n in words], pa.int64())})

        for batch in batches:
            for part in by_size(batch, "text"):
                for text in part["text"].drop_null().to_pylist():
                    for runs in letter_runs(text):
                        counts.update(runs)
                        if len(counts) > COUNTED:
                            yield counted()
        yield counted()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def common_prefixes(keys: list[str]) -> list[int]:
    """For each key of a sorted list, how many first letters it shares with the key before."""
    shared, before = [], ""
    for key in keys:
        n, most = 0, min(len(key), len(before))
        while n < most and key[n] == before[n]:
            n += 1
        shared.append(n)
        before = key
    return shared


def one_edit_away(keys: list[str], shared: list[int], word: str, prefix: int) -> Iterator[int]:
    """Places in the sorted ``keys`` after ``word`` that are one inserted, deleted or replaced letter from it.

    Only keys that have the first ``prefix`` (at least 1) letters of ``word`` are searched.
    """
    size, letters = len(word), word + "\0" * 4
    at = bisect_right(keys, word)
    end = bisect_left(keys, word[:prefix] + LAST, at)
    # rows[d]: edits from the first d letters of the key to the first d - 1, d and d + 1 of the word
    rows = [(1, 0, 1)] * (prefix + 1) + [(2, 2, 2)] * (size + 3)
    known = prefix
    while at < end:
        key = keys[at]
        for d in range(known, len(key)):
            letter, (less, same, more) = key[d], rows[d]
            a, b, c = letters[d - 1], letters[d], letters[d + 1]
            left = less if letter == a else less + 1
            left = left if left <= same else same + 1
            here = min(same if letter == b else same + 1, more + 1, left + 1)
            right = min(more if letter == c else more + 1, here + 1)
            if left > 1 and here > 1 and right > 1:
                # Once an edit is spent, only letters that match the word lead on: skip to the next of them.
                ahead = [x for x, spent in ((a, less), (b, same), (c, more)) if spent == 1 and x > letter]
                if same == 0:
                    at = bisect_left(keys, key[:d + 1] + LAST, at, end)
                else:
                    at = bisect_left(keys, key[:d] + min(ahead, default=LAST), at, end)
                break
            rows[d + 1] = left, here, right
        else:
            column = size - len(key) + 1
            if 0 <= column <= 2 and rows[len(key)][column] == 1:
                yield at
            at += 1
        if at < end:
            known = max(shared[at], prefix)


def _searched(key: str) -> int:
    """Letters, with the direction mark, that all near words of a key share with it in its direction or the other."""
    return 1 + (len(key) - 2) // 2


def _search(listed: pa.Table, wanted: pa.Table) -> pa.Table:
    """Near words among the ``wanted`` keys and the ``listed`` ones of a shard: their number, and the most frequent one."""
    order = sorted(zip(listed["key"].to_pylist(), listed["n"].to_pylist()))
    keys, counts = [k for k, _ in order], [n for _, n in order]
    shared = common_prefixes(keys)
    near, best = Counter(), {}
    for key, n in zip(wanted["key"].to_pylist(), wanted["n"].to_pylist()):
        ahead = key[0] == FORWARDS
        word = key[1:] if ahead else key[:0:-1]
        for at in one_edit_away(keys, shared, key, _searched(key)):
            other = keys[at][1:] if ahead else keys[at][:0:-1]
            half = min(len(word), len(other)) // 2
            if (word[:half] == other[:half]) == ahead:  # each pair counts in one direction only
                for one, form in ((word, (-counts[at], other)), (other, (-n, word))):
                    near[one] += 1
                    best[one] = min(best.get(one, form), form)
    rows = [{"word": word, "n_near": near[word], "best": {"rank": rank, "form": form}} for word, (rank, form) in best.items()]
    return pa.Table.from_pylist(rows, pa.schema({
        "word": pa.string(), "n_near": pa.int64(), "best": pa.struct({"rank": pa.int64(), "form": pa.string()})}))


def near_words(vocabulary: DataFrame, shard: int = SHARD) -> DataFrame:
    """For each ``word`` with a near one: how many there are (``n_near``) and the ``best`` of them.

    ``best`` holds ``rank``, the negative count, and ``form``, the word. A word
    with near ones in several shards has a row for each.
    """
    entries = vocabulary.select(F.explode(F.array(
        F.concat(F.lit(FORWARDS), "word"), F.concat(F.lit(BACKWARDS), F.reverse("word")))).alias("key"), "n")
    shards = 1 + 2 * vocabulary.count() // shard
    listed = materialise(entries.repartitionByRange(shards, "key").withColumn("shard", F.spark_partition_id()),
                         "sorted-words")
    ranges = sorted((r.low, r.shard) for r in listed.groupBy("shard").agg(F.min("key").alias("low")).collect())
    lows, numbers = [low for low, _ in ranges], [n for _, n in ranges]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, at = [], []
            for row, key in enumerate(batch["key"].to_pylist()):
                for i in range(bisect_right(lows, key) - 1, bisect_left(lows, key[:_searched(key)] + LAST)):
                    rows.append(row)
                    at.append(numbers[i])
            yield pa.record_batch({**dict(zip(["key", "n"], batch.take(pa.array(rows, pa.int64())).columns)),
                                   "shard": pa.array(at, pa.int32())})

    wanted = listed.select("key", "n").mapInArrow(route, "key string, n long, shard int")
    # A shard is small in bytes but not in work, so each gets a task of its own.
    listed, wanted = listed.repartition(shards, "shard"), wanted.repartition(shards, "shard")
    return listed.groupBy("shard").cogroup(wanted.groupBy("shard")).applyInArrow(
        _search, "word string, n_near long, best struct<rank: long, form: string>")


def follow(forms: DataFrame) -> DataFrame:
    """The last form that each ``word`` leads to, as ``root``, over rows of ``word, form``.

    Each pass doubles the steps taken. A form is at least twice as frequent as
    its word, so no chain is longer than the bits of a count.
    """
    roots = materialise(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = materialise(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "forms")
        roots = moved.drop("_moved")
        if moved.where("_moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, dominance: int = 2,
                      shard: int = SHARD) -> DataFrame:
    """Words of ``docs`` (``text``) with their more common spelling.

    Words are runs of Latin letters, A-Z lower-cased, of at least
    ``min_length`` letters and ``min_count`` occurrences (``n``). ``n_near``
    counts the words one edit away. ``form`` is the most frequent of them
    (of equals the first in code-point order) if it occurs ``dominance`` (at
    least 2) times as often as the word, and ``form_n`` its count; else both are
    null. ``root`` is where the forms lead in the end, the word itself without one.

    Null and empty texts have no words; without any word the result is empty.
    Repeated rows count each time; other columns are ignored.
    """
    if dominance < 2:
        raise ValueError("dominance must be at least 2")
    vocabulary = materialise(word_counts(docs, min_length).where(F.col("n") >= min_count), "vocabulary")
    alone = vocabulary.select("word", "n", F.lit(0).cast("long").alias("n_near"),
                              F.lit(None).cast("struct<rank: long, form: string>").alias("best"))
    found = near_words(vocabulary, shard).select("word", F.lit(None).cast("long").alias("n"), "n_near", "best")
    words = alone.union(found).groupBy("word").agg(
        F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    common = -F.col("best.rank") >= dominance * F.col("n")
    words = materialise(words.select("word", "n", "n_near", F.when(common, F.col("best.form")).alias("form"),
                                     F.when(common, -F.col("best.rank")).alias("form_n")), "near-words")
    roots = follow(words.where("form is not null"))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
