"""Runnable jobs over a folder of tables: each takes (spark, tables_dir) and returns its full result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.llm import (
    bpe, decontaminate, hard_negatives, jaccard, language, licenses, phrases, quality, repeats, simhash, token_files, topk, warc,
)
from lapsekit.session import job_dir
from lapsekit.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one, by inner product of whole numbers."""
    vectors = topk.whole_vectors(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def negatives_of_embeddings(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth embedding and its five best positives, by inner product of whole numbers."""
    rows = embeddings.select("vec_id", "label", topk.whole_numbers("embedding").alias("vector"))
    return hard_negatives.hard_negatives(rows, rows.where("vec_id % 100 = 0"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of documents that share 85 per cent of their four-word shingles."""
    return jaccard.similar_documents(_table(spark, tables_dir, "documents"), words=4, percent=85)


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language of the documents."""
    return phrases.collocations(_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, three differing bits."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), words=3, max_bits=3)


def encode_with_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's ids, and of the bytes decoded from them."""
    return bpe.encoding_digests(_table(spark, tables_dir, "documents"), bpe.Vocabulary(_tokenizer("byte_bpe_50k.tiktoken")))


def _remainder(of: int):
    """A document's fold: CRC-32 of its id as text, modulo ``of``."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language, score and spans of every document; a quarter of the rows is held out from learning."""
    docs = _table(spark, tables_dir, "documents")
    profile = language.learn(docs.where(_remainder(4) != 2))
    return language.identify(docs, profile).drop("known").withColumn("held_out", _remainder(4) == 2)


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the rows is held out from learning."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").where(_remainder(5) != 0).select("doc_id", F.col("quality").alias("label"))
    model = quality.train(docs, labels)
    return quality.score_documents(docs, model).withColumn("held_out", _remainder(5) == 0)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once."""
    return repeats.repeat_digests(_table(spark, tables_dir, "documents"), length=400)


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it was found."""
    return decontaminate.contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in every document."""
    return licenses.scan(_table(spark, tables_dir, "documents"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to web archives in the shared work folder and returns what is read back from them."""
    path = job_dir(spark, "archives", uuid.uuid4().hex)
    warc.write_pages(_table(spark, tables_dir, "pages"), path)
    return warc.page_records(warc.read_records(spark, path))


def compressed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every document's token ids to compressed files in the shared work folder; returns what is read back."""
    path = job_dir(spark, "tokens", uuid.uuid4().hex)
    token_files.write_tokens(_table(spark, tables_dir, "documents"), path, _tokenizer("byte_bpe_50k.json"))
    return token_files.read_tokens(spark, path)
