import pytest

import corpus_pipeline
from earmark.llm.relational import store
from tests.comparison import rows_of
from tests.llm.samples import prose, table, with_clashing_columns

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
BENCHMARK_TEXT = prose("item", 20)


def make_toxic_text(seed):
    # Made-up words stand in for toxic terms.
    return f"{prose(seed, 30)} grumblewort {prose((seed, 2), 30)} snarfle"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    documents = [
        (n, make_toxic_text(n) if n < 40 else prose(n, 60), f"source {n % 3}")
        for n in range(240)
    ]
    tables = {
        "documents": table(spark, documents, DOCUMENT_SCHEMA),
        "labels": table(
            spark, [(n, int(n < 40)) for n in range(240)], "doc_id long, toxic int"
        ),
        "benchmark": table(spark, [(1, BENCHMARK_TEXT)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def results_by_stage(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = store(stage(spark, docs, data_dir), name)
    return results


def test_each_stage_filters_expected_documents_and_handles_edge_cases(spark, data_dir):
    clean_text = prose("clean", 200)
    rows = [
        (1, clean_text, "a"),
        (1, clean_text, "a"),
        (2, f"{clean_text} more", "a"),
        (3, make_toxic_text("new"), "a"),
        (4, BENCHMARK_TEXT, "a"),
    ]
    rows += [
        (5, None, None),
        (6, "", "a"),
        (None, prose("unnamed", 50), None),
        (7, prose("long", 30_000), "b"),
    ]
    docs = with_clashing_columns(table(spark, rows, DOCUMENT_SCHEMA))
    results = results_by_stage(spark, docs, data_dir)
    assert {
        name: [doc_id for doc_id, in rows_of(df, "doc_id")]
        for name, df in results.items()
    } == {
        "toxicity": [1, 1, 2, 4, 5, 6, 7, None],
        "near_dedup": [1, 4, 5, 6, 7, None],
        "decontamination": [1, 5, 6, 7, None],
        "mixing": [1, 1, 1, 7, None, None, None],
        "sharding": [1, 1, 1, 7, None, None, None],
    }
    assert len(set(rows_of(results.pop("sharding"), "shard", "slot"))) == 7
    assert all(df.columns == docs.columns for df in results.values())


def test_every_stage_handles_empty_input(spark, data_dir):
    assert all(
        df.isEmpty()
        for df in results_by_stage(
            spark, table(spark, [], DOCUMENT_SCHEMA), data_dir
        ).values()
    )
