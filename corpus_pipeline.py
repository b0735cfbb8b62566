"""Pipeline that turns raw documents into a sharded training mix.

Each stage takes the previous stage's output and the data directory containing its auxiliary tables. All stages but
the last preserve the input columns exactly, regardless of their names. Null and empty texts pass the three filters
and are dropped during mixing because they have no words. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earmark.llm.corpus import TEXT, read_table
from earmark.llm.decontamination import drop_contaminated
from earmark.llm.expressions import count_words
from earmark.llm.near_dedup import drop_near_duplicates
from earmark.llm.queries import NUM_SHARDS, build_toxicity_model, plan_training_mix
from earmark.llm.relational import store
from earmark.llm.sharding import assign_shards, regular_layout
from earmark.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of at least 0.5, using a model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (5-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to 3x) so that each source reaches its target share of words."""
    return plan_training_mix(docs, count_words(TEXT)).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a region, rack, shard and slot."""
    return assign_shards(docs, regular_layout(NUM_SHARDS))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
