"""Named corpus jobs: each reads its tables from a folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotaflow.llm.benchmark_leaks import find_leaks
from rotaflow.llm.bpe import decoded, encoded
from rotaflow.llm.credentials import KINDS, spans_text, with_credentials
from rotaflow.llm.filter_audit import document_failures, filter_steps
from rotaflow.llm.language_model import score_texts
from rotaflow.llm.licenses import licence_notices as find_notices
from rotaflow.llm.near_copies import near_copy_groups
from rotaflow.llm.packing import packed, token_pieces
from rotaflow.llm.phrases import collocations
from rotaflow.llm.quality import fit_quality, with_quality
from rotaflow.llm.storage import read_table
from rotaflow.llm.token_files import read_token_files, write_token_files
from rotaflow.llm.toxicity import fit_models, with_toxicity
from rotaflow.llm.vectors import near_vectors
from rotaflow.sinks.writers import new_run_dir

ALERT = 0.3
END_ID = 2
SEQUENCE_END_ID, SEQUENCE_TOKENS = 1, 4096


def vocabulary_file() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(parts: int) -> Column:
    """A document's fold, by the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's toxicity score, learned outside fold 2 of 4."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    models = fit_models(docs, labels, fold(4) != 2)
    return with_toxicity(docs.select("doc_id", "text"), models).select(
        "doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= ALERT).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's shingle count, group of near copies, and whether it is the one kept."""
    return near_copy_groups(read_table(spark, base_dir, "documents"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item that they hold."""
    found = find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "item_id", "n_shared", "containment")


def credential_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's credentials: counts by kind, all spans, and a digest of those that stand alone."""
    found = with_credentials(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    counts = [F.size(F.filter("base_spans", lambda s, k=k: s["rank"] == k)).cast("long").alias(f"n_{KINDS[k]}") for k in range(3)]
    return found.select("doc_id", *counts, F.sha2(spans_text(F.col("base_spans")), 256).alias("base_sha256"),
                        spans_text(F.array_sort(F.concat("base_spans", "linked_spans"))).alias("spans"))


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's number of tokens, with digests of its ids and of the text they decode to."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    ids = encoded(docs, vocabulary_file()).select("doc_id", "token_ids")
    return decoded(ids, vocabulary_file()).select(
        "doc_id", F.floor(F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus as token files, and return each document's place, size and checksum as read back."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, base_dir, "documents"), vocabulary_file(), END_ID, path)
    return read_token_files(spark, path).select(
        "doc_id", "start", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's quality score, learned outside fold 0 of 5."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    model = fit_quality(docs, labels, fold(5) != 0)
    return with_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= ALERT).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's log-probability by a model learned outside fold 2 of 7."""
    scored = score_texts(read_table(spark, base_dir, "documents"), F.coalesce(fold(7) != 2, F.lit(True)))
    return scored.withColumn("held_out", F.coalesce(fold(7) == 2, F.lit(False)))


def vector_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each embedding's number of near duplicates, its group, and whether it is the one kept."""
    return near_vectors(read_table(spark, base_dir, "embeddings"))


def licence_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in documents, with their places."""
    return find_notices(read_table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 4096, with a checksum of its ids."""
    pieces = token_pieces(read_table(spark, base_dir, "documents"), vocabulary_file(), SEQUENCE_END_ID, SEQUENCE_TOKENS)
    described = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packed(described, SEQUENCE_TOKENS)


def filter_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each of five document filters removes, at each place of every order, by source."""
    return filter_steps(document_failures(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")), "ABCDE")


def common_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations(read_table(spark, base_dir, "documents"))
