"""Benchmark passages in training documents, found by spaced seeds.

A seed looks at some words of a short run and ignores the others, so a changed
word breaks only the seeds that look at it. The seeds of all benchmark
passages are joined with the seeds at every word of the documents. Each hit
proposes one alignment of a passage with a document; the aligned words are then
compared one by one, and the stretch that agrees best decides, wherever in the
passage it begins.

Everything is DataFrame work; texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizregister.llm.storage import materialise

#: Words a seed looks at (1) and ignores (0).
SEEDS = ("110100110101", "111010010011", "1101011")
#: Longer benchmark items are compared in passages of this many words, which overlap by half.
PASSAGE = 240
#: Words of the shortest stretch that counts; of a shorter item, the whole counts.
STRETCH = 13
#: Share of a stretch's words that must stand at the same places.
SHARE = 0.8
#: Benchmark seeds that are sent to all executors (about 60 bytes each); more are joined by a shuffle.
BROADCAST_LIMIT = 1_000_000


def words(text: Column) -> Column:
    """Lower-case words of letters and digits; punctuation and white space separate them."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _seeds(found: Column, at: Column) -> Column:
    """Hashes of the seeds that begin at a word (from 0); null where one would run over the end."""
    return F.array(*(
        F.when(at + len(seed) <= F.size(found), F.xxhash64(F.lit(i), *(
            F.get(found, at + k) for k, looks in enumerate(seed) if looks == "1")))
        for i, seed in enumerate(SEEDS)))


def _at_each_word(table: DataFrame, *keep: str) -> DataFrame:
    """One row for each seed of each row's ``words``: its ``place`` and ``seed``."""
    return (table.select(*keep, "words", F.posexplode("words").alias("place", "word"))
            .select(*keep, "place", F.explode(_seeds(F.col("words"), F.col("place"))).alias("seed"))
            .where("seed is not null"))


def benchmark_passages(benchmark: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    """Each item's words in passages of at most ``length``: item, start and words."""
    items = benchmark.select(F.col(id_col).alias("item"), words(F.col(text_col)).alias("all")).where(F.size("all") > 0)
    last = F.greatest(F.size("all") - length, F.lit(0))
    starts = F.array_distinct(F.concat(F.sequence(F.lit(0), last, F.lit(max(1, length // 2))), F.array(last)))
    return (items.select("item", "all", F.explode(starts).alias("start"))
            .select("item", "start", F.slice("all", F.col("start") + 1, length).alias("words")).distinct())


def best_stretch(equal: Column, least: Column, share: float) -> Column:
    """The share of ones in the stretch of at least ``least`` of the flags that has most ones beyond ``share``.

    It is at least ``share`` if any such stretch reaches that. Of equally good stretches the longest counts.
    """
    flag = lambda i: F.coalesce(F.get(equal, i), F.lit(0))

    def step(state: Column, end: Column) -> Column:
        start = end - least
        ones, before = state["ones"] + flag(end - 1), state["before"] + flag(start - 1)
        begin = F.when(start < 0, state["begin"]).otherwise(F.least(state["begin"], F.struct(
            (before - start * F.lit(share)).alias("low"), start.alias("at"), before.alias("ones"))))
        best = F.greatest(state["best"], F.struct(
            (ones - end * F.lit(share) - begin["low"]).alias("more"), (end - begin["at"]).alias("size"), (ones - begin["ones"]).alias("ones")))
        return F.struct(ones.alias("ones"), before.alias("before"), begin.alias("begin"), best.alias("best"))

    none = lambda first, *names: F.struct(F.lit(float(first)).alias(names[0]), *(F.lit(0).alias(n) for n in names[1:]))
    start = F.struct(F.lit(0).alias("ones"), F.lit(0).alias("before"), none("inf", "low", "at", "ones").alias("begin"),
                     none("-inf", "more", "size", "ones").alias("best"))
    return F.aggregate(F.sequence(F.lit(1), F.size(equal)), start, step, lambda s: s["best"]["ones"] / s["best"]["size"])


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           item_id_col: str = "item_id", item_text_col: str = "text", share: float = SHARE,
                           stretch: int = STRETCH, length: int = PASSAGE, broadcast_limit: int = BROADCAST_LIMIT) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds a stretch.

    A stretch is any run of at least ``stretch`` of the item's words, or the
    whole of a shorter item, of which at least ``share`` stand in the document
    in the same order and at the same distances. Returns the document's id, the
    item's id and ``overlap``, that share in the best stretch. Items shorter than
    the shortest seed (7 words) prove nothing and are left out, as are null
    texts and ids. One changed word can hide an item of 7 or 8 words from all
    seeds; stretches of 13 words or more are hardly ever missed. ``length`` must
    be at least four times ``stretch``.
    """
    passages = benchmark_passages(benchmark, id_col=item_id_col, text_col=item_text_col, length=length)
    seeds = _at_each_word(passages, "item", "start").withColumnRenamed("place", "within")
    if seeds.count() <= broadcast_limit:
        seeds = F.broadcast(seeds)
    texts = docs.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("words")).where("id is not null")
    hits = (_at_each_word(texts, "id").join(seeds, "seed")
            .select("id", "item", "start", (F.col("place") - F.col("within")).alias("shift")).distinct())
    # Only documents with hits are read again; their ids are few, and a written table tells Spark how few.
    hits = materialise(hits, "seed-hits")
    texts = (docs.join(hits.select(F.col("id").alias(id_col)).distinct(), id_col, "left_semi")
             .select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("words")))
    # Words before the first or past the last count as different.
    least = F.least(F.size("passage"), F.lit(stretch))
    equal = F.transform("passage", lambda word, i: F.get(F.col("words"), F.col("shift") + i).eqNullSafe(word).cast("int"))
    enough = lambda flags: F.size(F.filter(flags, lambda x: x == 1)) >= least * share
    found = F.transform(F.filter(F.array(equal), enough), lambda flags: best_stretch(flags, least, share))
    near = texts.join(hits, "id").join(passages.withColumnRenamed("words", "passage"), ["item", "start"])
    return (near.select("id", "item", F.explode(F.filter(found, lambda x: x >= share)).alias("overlap"))
            .groupBy(F.col("id").alias(id_col), F.col("item").alias(item_id_col)).agg(F.max("overlap").alias("overlap")))
