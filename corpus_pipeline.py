"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, sf_dir), with ``docs`` as the stage before left
them and ``sf_dir`` the folder of the other tables. All but the last return
the columns of ``documents``.
"""

import os
import uuid

from pyspark.sql import functions as F

from lapsekit.llm import bpe, decontaminate, language, repeats, simhash
from lapsekit.session import job_dir
from lapsekit.sources.tables import table_path


def _keyed(docs):
    """``docs`` with ``_row``, equal only for rows with the same id and text; sorts by id, rows without one last."""
    return docs.withColumn("_row", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.md5(F.col("text").cast("binary")).alias("text")))


def _only(keyed, rows, how):
    """Rows of ``keyed`` whose key is (left_semi) or isn't (left_anti) in ``rows``."""
    return keyed.join(rows.select("_row").distinct(), "_row", how)


def keep_known_languages(spark, docs, sf_dir):
    """Drops documents without a letter and those mostly outside the languages that ``docs`` is labelled with."""
    keyed = _keyed(docs)
    found = language.identify(keyed, language.learn(docs), id_col="_row")
    return _only(keyed, found.where((F.col("lang_pred") == "und") | (F.col("known") < 0.5)), "left_anti").drop("_row")


def keep_one_of_near_duplicates(spark, docs, sf_dir):
    """Keeps the document with the smallest id of each group; of repeated rows, one. Rows without an id go if their group has one."""
    keyed = _keyed(docs)
    groups = simhash.near_duplicates(keyed, id_col="_row", words=3, max_bits=3)
    return _only(keyed, groups.where(F.col("_row") == F.col("component_id")), "left_semi").dropDuplicates(["_row"]).drop("_row")


def cut_repeated_passages(spark, docs, sf_dir):
    """Cuts passages of 200 bytes or more, some fifty short words, that occur elsewhere too; the documents stay."""
    left = repeats.remove_repeats(docs, length=200)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def drop_benchmark_leaks(spark, docs, sf_dir):
    """Drops documents that hold an item of the benchmark."""
    keyed = _keyed(docs)
    leaks = decontaminate.contaminated(keyed, spark.read.parquet(table_path(sf_dir, "benchmark")), id_col="_row")
    return _only(keyed, leaks, "left_anti").drop("_row")


def encode(spark, docs, sf_dir):
    """Token ids of every document that is left, with their count."""
    return bpe.encode_documents(docs, bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark, sf_dir):
    """Applies all stages to ``documents``; each one's result is stored in the shared work folder."""
    folder = job_dir(spark, "pipeline", uuid.uuid4().hex)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(path := f"{folder}/{number}")
        docs = spark.read.parquet(path)
    return docs
