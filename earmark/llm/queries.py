"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.llm.corpus import DOC_ID, TEXT, read_table
from earmark.llm.decontamination import find_benchmark_overlap
from earmark.llm.expressions import count_words
from earmark.llm.language_id import identify_languages, train_language_model
from earmark.llm.line_dedup import remove_duplicate_lines
from earmark.llm.mixing import MixPlan, plan_mix, cycle_weights
from earmark.llm.near_dedup import SimilarityConfig, find_near_duplicates
from earmark.llm.neighbours import VEC_ID, find_nearest_neighbours
from earmark.llm.relational import broadcast_if_small, store
from earmark.llm.sharding import compute_shard_address, assign_shards, regular_layout
from earmark.llm.substring_dedup import remove_duplicate_passages
from earmark.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model

NUM_SHARDS = 8


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus, returning each document with its removed spans."""
    return remove_duplicate_passages(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.85 on three-word shingles."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(3, Fraction(85, 100))
    )
    return groups.select(DOC_ID, "n_shingles", "component_id", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. One fifth of the documents are excluded from training and marked ``held_out``."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), build_toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        DOC_ID,
        _in_fold(0, of=5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents are excluded from training and marked ``held_out``."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    predictions = identify_languages(
        documents, train_language_model(documents.where(~is_held_out))
    )
    return predictions.select(
        DOC_ID,
        is_held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        "score",
        "accepted",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram from a benchmark item, and hash the matching item ids."""
    overlap = find_benchmark_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        DOC_ID,
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that match an earlier line in the corpus, exactly or within two edits."""
    return remove_duplicate_lines(read_table(spark, data_dir, "documents"))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot from its id alone, and report its shard after scaling out by one shard."""
    size = F.coalesce(F.octet_length(TEXT), F.lit(0)).cast("long") + 1
    doc_stats = read_table(spark, data_dir, "documents").select(
        DOC_ID,
        size.alias("size"),
        F.crc32(TEXT).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    grown_shard = compute_shard_address(DOC_ID, regular_layout(NUM_SHARDS + 1))["shard"]
    assigned = assign_shards(doc_stats, regular_layout(NUM_SHARDS))
    return assigned.select(
        *doc_stats.columns,
        "shard",
        "slot",
        grown_shard.alias("grown_shard"),
        "region",
        "rack",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.where(F.col(VEC_ID) % 50 == 0), limit=5
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, with its source's size and target."""
    word_counts = read_table(spark, data_dir, "documents").select(
        DOC_ID, "source", count_words(TEXT).alias("words")
    )
    return plan_training_mix(store(word_counts, "word-counts"), F.col("words")).report()


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``, holding out one fifth for evaluation."""
    labels = (
        read_table(spark, data_dir, "labels")
        .select(DOC_ID, "toxic")
        .where(~_in_fold(0, of=5))
    )
    texts = read_table(spark, data_dir, "documents").select(DOC_ID, TEXT)
    return train_toxicity_model(texts.join(broadcast_if_small(labels), DOC_ID))


def plan_training_mix(documents: DataFrame, word_count: Column) -> MixPlan:
    """Plan a mix with source weights cycling through 5, 2 and 1. Sampling slightly favours longer documents."""
    return plan_mix(
        documents,
        cycle_weights(5, 2, 1),
        word_count,
        importance=F.sqrt(word_count),
        max_copies=3,
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col(DOC_ID).cast("string")) % of).eqNullSafe(fold)
