from pyspark.sql import functions as F

from earmark.quality.profiles import describe_duplicate_keys
from tests.comparison import rows_of
from tests.metering import metered


def test_full_rows_are_shuffled_only_for_duplicate_keys(spark, no_broadcast):
    key = F.when(F.col("id") > 1, F.greatest("id", F.lit(4))).alias("key")
    df = spark.range(5_000).select(
        key, F.sha2(F.col("id").cast("string"), 512).alias("text")
    )
    with metered(spark) as metrics:
        assert rows_of(describe_duplicate_keys(df, "table", "key")) == [
            ("table", "4", 3, 3),
            ("table", None, 2, 2),
        ]
    assert metrics.bytes_shuffled < 5_000 * 128 / 4
