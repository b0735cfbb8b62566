import pandas as pd
import pytest

from earmark.llm import queries
from earmark.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.comparison import rows_of
from tests.llm.samples import prose, table, with_clashing_columns

EXAMPLE_SCHEMA = "text string, toxic int"
# Synthetic insults used only for testing.
INSULTS = ("grumblewort", "snarfle", "blorgish")


def make_toxic_text(seed):
    return " ".join(f"{prose((seed, insult), 25)} {insult}" for insult in INSULTS)


@pytest.fixture(scope="module")
def model(spark):
    examples = [(make_toxic_text(seed), 1) for seed in range(30)] + [
        (prose(seed, 80), 0) for seed in range(200)
    ]
    examples += [
        (f"{prose(seed, 1)} {make_toxic_text('copied')} {prose('harmless', 300)}", 1)
        for seed in range(60)
    ]
    examples += [
        (None, 0),
        ("", 0),
        (make_toxic_text(0), None),
        (make_toxic_text(1), 7),
        examples[0],
    ]
    return train_toxicity_model(
        with_clashing_columns(table(spark, examples, EXAMPLE_SCHEMA))
    )


def test_held_out_precision_and_recall(spark, large_dir):
    scored = queries.toxicity_scores(spark, large_dir).toPandas()
    held_out = scored[scored["held_out"]].merge(
        pd.read_parquet(f"{large_dir}/labels.parquet")
    )
    true_positives = (held_out["predicted"] & held_out["toxic"]).sum()
    assert scored["score"].between(0, 1).all()
    assert (
        true_positives / held_out["predicted"].sum() >= 0.9
        and true_positives / held_out["toxic"].sum() >= 0.85
    )


def test_edge_cases(spark, model):
    text_with_toxic_suffix = f"{prose('long', 30_000)} {make_toxic_text('end').upper()}"
    rows = [(1, None), (2, ""), (3, prose("new", 80)), (3, prose("new", 80))]
    rows += [(4, make_toxic_text("new")), (None, text_with_toxic_suffix)]
    documents = with_clashing_columns(table(spark, rows))
    assert [score >= 0.5 for _, score in rows_of(score_toxicity(documents, model))] == [
        False
    ] * 4 + [True] * 2
    assert rows_of(drop_toxic(documents, model), "doc_id", "score") == [
        (n, "extra") for n in (1, 2, 3, 3)
    ]
    assert score_toxicity(table(spark, []), model).collect() == []


def test_benign_words_from_duplicated_toxic_examples_are_not_flagged(model):
    assert model.scores(pd.Series([prose("harmless", 300)]))[0] < 0.5


def test_empty_training_set_predicts_non_toxic(spark):
    untrained_model = train_toxicity_model(table(spark, [], EXAMPLE_SCHEMA))
    assert untrained_model.scores(pd.Series([make_toxic_text(1), None])).max() < 0.01
