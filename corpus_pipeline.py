"""Cleaning of a document corpus for language-model training, stage by stage.

Each stage takes (spark, docs, folder) and keeps, changes or encodes all
documents that its predecessor left. Between stages the documents are written
as Parquet, so a lost executor repeats no earlier stage.

Null and empty texts pass every stage like other texts. Documents without an id
can be neither compared nor reported, so only the quality stage can drop them.
Rows that repeat an id are one document: they stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizregister.llm.contamination import contaminated_documents
from bizregister.llm.jobs import pseudonym_key, read_table, tokenizer_file
from bizregister.llm.pieces import encode_pieces
from bizregister.llm.pseudonyms import pseudonymise
from bizregister.llm.quality import fit, quality_score
from bizregister.llm.simhash import near_duplicates
from bizregister.llm.storage import materialise


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = fit(docs, read_table(spark, folder, "labels"), "quality")
    return docs.where(quality_score(F.col("text"), model) >= 0.3)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id."""
    groups = near_duplicates(docs, shingle=3, distance=2)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    leaks = contaminated_documents(docs, read_table(spark, folder, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in all texts by pseudonyms."""
    columns = docs.columns
    docs = pseudonymise(docs, pseudonym_key())
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(columns) if "n_chars" in columns else docs


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    return encode_pieces(docs, model, decode=True).withColumn(
        "n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("pseudonyms", replace_personal_data),
    ("pieces", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, one after the other, over the folder's ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, folder)
