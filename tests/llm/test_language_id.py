import pandas as pd

from earmark.llm import queries
from earmark.llm.language_id import (
    identify_languages,
    hash_subwords,
    train_language_model,
)
from tests.comparison import rows_of
from tests.llm.samples import sort_rows, prose, table, with_clashing_columns

EXAMPLE_SCHEMA = "text string, lang string"
# Synthetic languages, distinguished by their alphabets.
ALPHABETS = {"aa": "abcdefgh", "bb": "ghijklmn", "cc": "абвгдежз"}


def test_held_out_accuracy(spark, medium_dir):
    predictions = (
        queries.language_id(spark, medium_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{medium_dir}/documents.parquet"))
    )
    held_out = predictions[predictions["held_out"]]
    assert len(predictions) == 1000 and predictions["score"].between(0, 1).all()
    assert (held_out["lang_pred"] == held_out["lang"]).mean() >= 0.97 and held_out[
        "accepted"
    ].mean() >= 0.95


def test_chunking_long_text_preserves_all_subwords():
    assert sum(map(len, hash_subwords("x" * 100_000))) == 100_001 + 100_000 + 99_999


def test_handles_edge_cases_and_rejects_unknown_languages(spark):
    examples = [
        (prose(seed, 30, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(40)
    ]
    examples += [(None, "aa"), ("12", "dd"), ("abc", None), examples[0]]
    model = train_language_model(
        with_clashing_columns(table(spark, examples, EXAMPLE_SCHEMA))
    )
    mixed_text = (
        f"{prose(1, 2000, ALPHABETS['aa'])} {prose(2, 40_000, ALPHABETS['cc'])}"
    )
    short_text = prose("unseen", 10, ALPHABETS["bb"])
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3!"),
        (4, short_text),
        (4, short_text),
        (None, mixed_text),
    ]
    predictions = identify_languages(with_clashing_columns(table(spark, rows)), model)
    assert model.languages == ("aa", "bb", "cc")
    assert rows_of(predictions, "doc_id", "language", "accepted") == sort_rows(
        [
            (1, "und", False),
            (2, "und", False),
            (3, "und", False),
            (4, "bb", True),
            (4, "bb", True),
            (None, "cc", True),
        ]
    )
    assert model.predict(prose(3, 50, "αβγδεζηθ"))[1] < model.min_score


def test_distinguishes_languages_with_few_subwords_per_example(spark):
    examples = [
        (prose(seed, 30, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(40)
    ]
    model = train_language_model(
        table(spark, examples, EXAMPLE_SCHEMA), subwords_per_example=24
    )
    assert [
        model.predict(prose("unseen", 30, alphabet))[0]
        for alphabet in ALPHABETS.values()
    ] == list(ALPHABETS)


def test_handles_empty_tables(spark):
    model = train_language_model(table(spark, [], EXAMPLE_SCHEMA))
    assert model.predict("some words") == ("und", 0.0)
    assert identify_languages(table(spark, []), model).collect() == []
