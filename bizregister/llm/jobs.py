"""Jobs over a folder of corpus tables, one function of (spark, folder) each.

``documents`` holds (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). Tokenizer
files are looked up in the folder that the environment variable TOKENIZER_DIR
names. Pseudonyms are made with the key in PSEUDONYM_KEY; without it each job
draws its own, and pseudonyms then link values within that job only.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizregister.llm.contamination import contaminated_documents
from bizregister.llm.language_model import text_scores, train_trigrams
from bizregister.llm.mixing import mix_sources
from bizregister.llm.nearest import top_k
from bizregister.llm.passages import remove_repeated_passages
from bizregister.llm.pieces import encode_pieces
from bizregister.llm.pseudonyms import pseudonymise
from bizregister.llm.quality import fit, quality_scores
from bizregister.llm.simhash import near_duplicates
from bizregister.llm.spelling import spelling_variants
from bizregister.llm.token_counts import token_counts


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int, id_col: str = "doc_id"):
    """A repeatable part, from 0 to parts - 1, for each id; part 0 is held out from learning."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def pseudonym_key() -> str:
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data replaced, and how many values were."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pseudonymise(docs, pseudonym_key(), count_col="n_replaced")


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document; a tenth of the documents is held out from training."""
    docs = read_table(spark, folder, "documents")
    model = train_trigrams(docs.where(fold(10) != 0))
    return text_scores(docs, model).select(
        "doc_id", (fold(10) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score", "perplexity")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle=3, distance=2)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out from learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit(docs, labels.where(fold(5) != 0), "quality")
    return quality_scores(docs, model).withColumn("held_out", fold(5) == 0).select(
        "doc_id", "held_out", "score", "predicted")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, how many lie in passages of 50 words repeated from earlier ones, and a digest of the rest."""
    kept = remove_repeated_passages(read_table(spark, folder, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def in_64ths(embeddings: DataFrame) -> DataFrame:
    """Components as whole numbers of 64ths, rounded down; null where they are not finite."""
    finite = lambda x: F.when(F.abs(x) < float("inf"), F.floor(x * 64).cast("double"))  # floor() alone makes NaN 0
    return embeddings.select("vec_id", F.transform("embedding", lambda x: finite(x.cast("double"))).alias("embedding"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products for every twentieth embedding, on components in 64ths."""
    return top_k(in_64ths(read_table(spark, folder, "embeddings")), F.col("vec_id") % 20 == 0, k=20)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with those items."""
    return contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    rows = encode_pieces(read_table(spark, folder, "documents"), model, decode=True)
    return rows.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    return token_counts(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), limit=2048)


def spelling_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Words of the corpus with their more common spelling."""
    return spelling_variants(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of all documents in which the sources, in order of their names, weigh 1, 2, 3, 1, 2, 3 and so on."""
    docs = read_table(spark, folder, "documents")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = docs.select("source").distinct().select("source", (1 + (place - 1) % 3).alias("weight"))
    return mix_sources(docs, weights)
