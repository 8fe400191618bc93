"""Token counts of whole texts, without keeping any token.

Texts are cut before white space into parts that the tokenizer treats on
their own, so even a very long text is never encoded in one piece. Each batch
holds about the same number of bytes, sends only the parts it has not met
before to the tokenizer, and returns nothing but lengths.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizregister.llm.words import by_size

#: White space and the word after it; white space at the end stands alone. Tokenizers
#: count the separators U+001C to U+001F as part of a word.
PART = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
#: Parts whose token counts a worker remembers before it starts afresh, and the length of the longest one.
REMEMBERED, LONGEST = 1_000_000, 64


def cuts_at_space(tokenizer: dict) -> bool:
    """Whether a tokenizers file encodes the parts of a text as it does within the text."""
    def kinds(x) -> set:
        if isinstance(x, dict):
            return {x.get("type")}.union(*map(kinds, x.values()))
        return set().union(*map(kinds, x)) if isinstance(x, list) else set()

    steps = kinds(tokenizer.get("pre_tokenizer"))
    prefixed = re.search(r'"add_prefix_space": ?true', json.dumps(tokenizer.get("pre_tokenizer")))
    spaced = any(t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"]) for t in tokenizer["added_tokens"])
    # Patterns that name line breaks may join them with the punctuation before.
    joined = re.search(r"\\\\[rn]", json.dumps(tokenizer.get("pre_tokenizer")))
    return "ByteLevel" in steps and not spaced and not prefixed and not joined \
        and not kinds(tokenizer.get("normalizer")) & {"Prepend", "Strip", "Precompiled"}


@cache
def _counter(path: str) -> Callable[[list[str]], list[int]]:
    """Counts the tokens of texts with the library that the file belongs to."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        return lambda texts: [len(x) for x in model.encode(texts, num_threads=1)]

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path)
    model.no_truncation()
    model.no_padding()
    encode = lambda texts: [len(x) for x in model.encode_batch_fast(texts, add_special_tokens=False)]
    with open(path, encoding="utf-8") as file:
        if not cuts_at_space(json.load(file)):
            return encode
    known: dict[str, int] = {}

    def count(texts: list[str]) -> list[int]:
        if len(known) > REMEMBERED:
            known.clear()
        parts = [PART.findall(t) for t in texts]
        new = list(set().union(*parts) - known.keys())
        for i in range(0, len(new), 10_000):
            known.update(zip(new[i:i + 10_000], encode(new[i:i + 10_000])))
        counts = [sum(map(known.__getitem__, p)) for p in parts]
        for part in new:
            if len(part) > LONGEST:
                del known[part]
        return counts
    return count


def _count_rows(name: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(SparkFiles.get(name))
        for batch in batches:
            for part in by_size(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["bytes"], pa.array(count([t or "" for t in part["text"].to_pylist()]), pa.int64())],
                    ["id", "n_bytes", "n_tokens"])
    return rows


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of every whole text.

    ``tokenizer_path`` is a tokenizers ``.json`` or a sentencepiece ``.model``
    file; no begin, end or padding tokens are added and nothing is cut off.
    Returns one row per input row: the id, ``n_bytes`` (UTF-8), ``n_tokens``
    and ``over_limit`` (more than ``limit`` tokens). A null text counts as empty.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("bytes"))
    return (texts.mapInArrow(_count_rows(tokenizer_path.rpartition("/")[2]),
                             f"id {texts.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit).withColumnRenamed("id", id_col))
