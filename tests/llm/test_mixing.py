import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from earmark.llm.expressions import count_words
from earmark.llm.mixing import allocate_capped_targets, plan_mix, cycle_weights
from tests.comparison import rows_of
from tests.llm.samples import sort_rows, table, with_clashing_columns

WORD_COUNT_SCHEMA = "doc_id long, source string, words long"
TEXT_SCHEMA = "doc_id long, source string, text string"


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    targets = allocate_capped_targets(
        {"a": 10, "b": 100, "c": 890, "d": 5},
        {"a": 5, "b": 2, "c": 1},
        Fraction(1000),
        3,
    )
    assert targets == {"a": 30, "b": 300, "c": 670, "d": 0}


def test_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (n, rng.choices("abcd", [1, 10, 60, 20])[0], rng.randint(1, 400))
        for n in range(3000)
    ]
    reports = [
        plan_mix(
            documents, cycle_weights(5, 2, 1), F.col("words"), importance=F.col("words")
        )
        .report()
        .toPandas()
        for documents in (
            table(spark, rows, WORD_COUNT_SCHEMA),
            table(spark, rows[::-1], WORD_COUNT_SCHEMA).repartition(5),
        )
    ]
    report, repartitioned_report = (
        pdf.sort_values("doc_id", ignore_index=True) for pdf in reports
    )
    assert report.equals(repartitioned_report) and report["copies"].max() == 3
    for (_, target), source_rows in report.groupby(["source_size", "target"]):
        assert abs(source_rows["taken"].sum() - target) <= 200
        assert source_rows["copies"].max() - source_rows["copies"].min() <= 1


def test_inclusion_probability_is_proportional_to_importance_and_capped_at_one(spark):
    documents = table(
        spark, [(doc_id, "a", 1) for doc_id in range(9000)], WORD_COUNT_SCHEMA
    )
    importance = F.get(F.lit([1, 4, 64]), (F.col("doc_id") % 3).cast("int"))
    report = (
        plan_mix(documents, {"a": 1}, F.col("words"), importance=importance, share=0.5)
        .report()
        .toPandas()
    )
    assert report["copies"].sum() == 4500
    assert list(report.groupby(report["doc_id"] % 3)["copies"].mean()) == pytest.approx(
        [0.1, 0.4, 1.0], abs=0.02
    )


def test_edge_cases(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, None, "z"),
        (2, "b", None),
        (3, "b", ""),
        (4, "c", "w " * 10**5),
    ]
    documents = with_clashing_columns(table(spark, rows, TEXT_SCHEMA))
    mix = plan_mix(
        documents, cycle_weights(5, 2, 1), count_words("text"), importance=F.lit(None)
    )
    assert rows_of(mix.report()) == sort_rows(
        [
            (1, 2, 4, 12.0, 6, 3),
            (1, 2, 4, 12.0, 6, 3),
            (None, 1, 1, 3.0, 3, 3),
            (2, 0, 0, 0.0, 0, 0),
        ]
        + [(3, 0, 0, 0.0, 0, 0), (4, 10**5, 10**5, 99_990.0, 10**5, 1)]
    )
    assert mix.documents().columns == documents.columns
    assert (
        rows_of(mix.documents(), "doc_id", "copies")
        == [(1, "extra")] * 6 + [(4, "extra")] + [(None, "extra")] * 3
    )
    assert (
        plan_mix(table(spark, [], TEXT_SCHEMA), {}, count_words("text"))
        .report()
        .collect()
        == []
    )
