"""From raw documents to packed training sequences, in five stages.

Each stage takes all that the one before it kept.  ``run`` writes what a stage returns as Parquet below the
session's shared checkpoint folder and reads it again for the next one, so a lost executor costs one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwave.llm.decontamination import contamination
from tagwave.llm.language_id import predictions
from tagwave.llm.packing import pack_documents
from tagwave.llm.queries import SEQUENCE_TOKENS, WORD_TOKENIZER, language_model, table
from tagwave.llm.secret_scan import redacted
from tagwave.llm.simhash import near_duplicates
from tagwave.llm.tokenizing import tokenizer_path
from tagwave.session import new_work_dir

LEAST_LANGUAGE_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a recognisable language; null texts and texts without letters have none."""
    return docs.where(predictions(F.col("text"), language_model(docs))["score"] >= LEAST_LANGUAGE_SCORE)


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a key of its own for each row in _row, stored so that it stays the same when read again."""
    path = new_work_dir(spark, "row-keys")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: one with the least id, or any if none has an id."""
    keyed = with_row_keys(spark, docs)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row").alias("doc_id")
    extra = near_duplicates(keyed.select(order, "text")).where("doc_id._row <> component_id._row").select("doc_id._row")
    return keyed.join(extra, "_row", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that holds a benchmark passage, whatever its id."""
    keyed = with_row_keys(spark, docs)
    rows = keyed.select(F.col("_row").alias("doc_id"), "text")
    leaked = contamination(rows, table(spark, sf_dir, "benchmark")).where("contaminated").select(F.col("doc_id").alias("_row"))
    return keyed.join(leaked, "_row", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    clean = docs.withColumn("text", redacted(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences for training, a row for each piece of a document."""
    return pack_documents(docs, tokenizer_path(WORD_TOKENIZER), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed pieces."""
    folder, docs = new_work_dir(spark, "corpus"), table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
