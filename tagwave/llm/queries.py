"""Named jobs over a folder of tables: each runs one operator over a whole table and digests its output.

The digests (lengths, checksums, hashes of spans and texts) let two runs, or a run and a replay, be compared
without keeping the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwave.llm.byte_pairs import decoded, encoded
from tagwave.llm.chat import conversation_digests, format_conversations
from tagwave.llm.decontamination import contamination
from tagwave.llm.language_id import Model, fit, predictions
from tagwave.llm.line_frequency import quality_verdicts
from tagwave.llm.packing import pack_documents
from tagwave.llm.repeated_spans import without_repeats
from tagwave.llm.resharding import placed, rewrite, with_slots
from tagwave.llm.secret_scan import secret_spans
from tagwave.llm.simhash import near_duplicates
from tagwave.llm.token_counts import token_counts
from tagwave.llm.tokenizing import tokenizer_path
from tagwave.session import new_work_dir

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048
SHARDS = 8


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to keep by the base rules and by how many of their lines their host repeats."""
    return quality_verdicts(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = pack_documents(table(spark, folder, "documents"), tokenizer_path(WORD_TOKENIZER), SEQUENCE_TOKENS)
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Number and place of the secrets in every document."""
    found = table(spark, folder, "documents").select("doc_id", secret_spans(F.col("text")).alias("_spans"))
    count = lambda kind: F.size(F.filter("_spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = F.filter("_spans", lambda x: x["kind"] != "named")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("_spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in a benchmark item too, and in which items."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document when passages of 20 words or more that stand earlier are removed."""
    left = without_repeats(table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def is_held_out(key: str = "doc_id") -> Column:
    """A quarter of the documents, by a checksum of their id, that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string")), F.lit(4)) == 2, F.lit(False))


def language_model(documents: DataFrame) -> Model:
    """The language model that the labelled documents outside the held-out quarter give."""
    return fit(documents.where(~is_held_out()).select("doc_id", "text", "lang"), tokenizer_path(PIECES))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document's text."""
    documents = table(spark, folder, "documents")
    found = documents.select("doc_id", predictions(F.col("text"), language_model(documents)).alias("_found"))
    return found.select("doc_id", is_held_out().alias("held_out"), F.col("_found.lang").alias("lang_pred"), "_found.score")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and the least id among its near-duplicates."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents moved from shards by source to eight shards of near equal size, as they lie after the rewrite."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "source")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    present = F.pmod(F.crc32(F.col("source").cast("string")), F.lit(SHARDS))
    rows, affected = placed(documents, present, size, "doc_id", SHARDS)
    lying = rewrite(rows, affected, new_work_dir(spark, "shards")).select(
        "doc_id", "shard", "block", size.alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return with_slots(lying, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Turns and learned text of every conversation, read back from its formatted form."""
    return conversation_digests(format_conversations(conversations, tokenizer_path(BYTE_TOKENIZER)))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for one training sequence."""
    documents = table(spark, folder, "documents")
    counted = documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts(F.col("text"), tokenizer_path(WORD_TOKENIZER), by_word=True).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes that these ids decode to."""
    ranks = tokenizer_path(BYTE_RANKS)
    ids = table(spark, folder, "documents").select("doc_id", encoded(F.col("text"), ranks).alias("ids"))
    both = ids.select("doc_id", "ids", decoded(F.col("ids"), ranks).alias("bytes"))
    return both.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))
