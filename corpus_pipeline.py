"""Prepare a training corpus: documents in, token ids out.

Each stage is a function of (spark, docs, tables_dir) and works on all documents that the
stage before it kept.
"""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synclog.llm import bpe, jobs, language, mixing, neardup, secrets
from synclog.session import checkpoint_dir


def in_small_batches(spark: SparkSession) -> None:
    """Hand texts to Python 1,000 at a time from now on; whole documents make batches of Spark's usual size large."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters, and those whose language stays doubtful."""
    in_small_batches(spark)
    model = jobs.language_model(docs)
    if model is None:
        return docs
    found = docs.withColumn("__found", language.identify("text", model))
    return found.filter((F.col("__found.lang_pred") != language.UNKNOWN) & (F.col("__found.score") >= 0.5)).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every group that shares 80 % of its five-word runs."""
    in_small_batches(spark)
    copies = neardup.near_duplicates(docs, percent=80).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask credentials in the texts; every document stays."""
    in_small_batches(spark)
    clean = docs.withColumn("text", secrets.masked("text", secrets.train(docs)))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat each document as often as the target weights of its source ask for."""
    mixed = mixing.mix(docs, name="__mix")
    return mixed.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), F.col("__mix.copies").cast("int")))).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts for training."""
    in_small_batches(spark)
    encoded = docs.select("doc_id", "source", bpe.encode_text("text", jobs.tokenizer_json()).alias("token_ids"))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored in the shared checkpoint folder and read again."""
    folder = os.path.join(checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    docs = jobs.documents(spark, tables_dir)
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
