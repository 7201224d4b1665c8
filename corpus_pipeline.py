"""From raw documents to token ids: the stages of preparing a training corpus.

Each stage takes (spark, docs, folder of tables) and works on all documents
that the stage before it kept. ``run`` applies them in order and keeps every
result in the cluster's shared folder, so a lost executor never costs more
than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotaflow.llm.benchmark_leaks import find_leaks
from rotaflow.llm.bpe import encoded
from rotaflow.llm.credentials import redacted
from rotaflow.llm.jobs import ALERT, vocabulary_file
from rotaflow.llm.near_copies import near_copy_groups
from rotaflow.llm.storage import read_table, saved
from rotaflow.llm.toxicity import fit_models, with_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity models don't reject; texts that are null or empty stay."""
    models = fit_models(docs, read_table(spark, base_dir, "labels"))
    return with_toxicity(docs, models, "_toxicity").where(F.col("_toxicity") < ALERT).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest doc_id.

    Rows that repeat both id and text count as one. Rows without an id stay.
    """
    kept = near_copy_groups(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    once = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(docs.where("doc_id is null")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; items under five words don't count, as clean texts hold such phrases too."""
    leaks = find_leaks(docs, read_table(spark, base_dir, "benchmark"), min_words=5).select("text_key").distinct()
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["text_key"], "left_anti")


def redact_credentials(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    return redacted(docs)


def to_token_ids(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Each document's token ids, packed as little-endian unsigned 32-bit integers, and their number."""
    return encoded(docs, vocabulary_file()).select(
        "doc_id", "lang", "source", F.floor(F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("credentials", redact_credentials),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
