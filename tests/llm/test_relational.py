from collections import Counter

from pyspark.sql import functions as F

from earmark.llm import relational
from earmark.llm.corpus import anti_join_documents
from earmark.llm.relational import sample_balanced, salted_join
from tests.comparison import final_plan, initial_plan, rows_of
from tests.llm.samples import table


def test_salted_join_distributes_hot_key_across_partitions(
    spark, configure, no_broadcast
):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id"))
    )
    joined = salted_join(df, df.groupBy("key").count(), ["key"], "count", ["id"])
    partition_sizes = [
        size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 7_500


def test_anti_join_does_not_broadcast_above_row_threshold(spark, monkeypatch):
    monkeypatch.setattr(relational, "BROADCAST_ROWS", 1)
    documents = table(spark, [(1, "a"), (2, None), (None, "c")])
    result = anti_join_documents(
        documents,
        documents.where("doc_id IS DISTINCT FROM 1").withColumn(
            "text_hash", F.xxhash64("text")
        ),
    )
    assert "Broadcast" not in final_plan(result) and rows_of(result) == [(1, "a")]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(20_000).withColumn(
        "label", F.when(F.col("id") > 50, F.col("id") % 40 == 0)
    )
    sample = rows_of(sample_balanced(df, "label", 400))
    label_counts = Counter(label for _, label in sample)
    assert (
        len(sample) <= 400
        and set(label_counts) == {True, False}
        and min(label_counts.values()) > 160
    )
    assert rows_of(sample_balanced(df.repartition(3), "label", 400)) == sample


def test_sampling_filter_is_pushed_below_join_shuffle(spark, no_broadcast):
    texts = spark.range(5_000).withColumn("text", F.md5(F.col("id").cast("string")))
    labels = spark.range(5_000).withColumn("label", F.col("id") % 5 == 0)
    plan = initial_plan(
        sample_balanced(texts.join(labels, "id").drop("id"), "label", 100)
    )
    assert "xxhash64" in plan.partition("Exchange hashpartitioning(id")[2]
