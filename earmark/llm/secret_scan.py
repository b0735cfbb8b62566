"""Secret scanning: a high-recall regex finds candidates, and a random forest filters out the false positives.

The forest is trained on labelled findings. Its features are a candidate's length, its character class transitions,
its dictionary word coverage, the document path and the surrounding words. A scan is a single pass of SQL
expressions over the corpus, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.llm.corpus import DOC_ID, TEXT
from earmark.llm.expressions import bind, prefix_sums
from earmark.llm.forest import Forest, train_forest
from earmark.llm.relational import sample_balanced, store

CONTEXT_CHARACTERS = 48

# A candidate is an assigned value of at least 8 printable characters, or any run of at least 20 token characters.
_ASSIGNMENT_PATTERN = r"""[=:][ \t]{0,4}["']?"""
_CANDIDATE_PATTERN = rf"(?<![\w+/-])[\w+/-]{{20,}}+={{0,2}}|{_ASSIGNMENT_PATTERN}[!#-&(-+\--9?-~]{{8,}}+={{0,2}}"

# Keywords that typically appear near credentials, near harmless identifiers, and in examples, respectively.
_CONTEXT_PATTERNS = (
    "passw|pwd|secret|token|key|auth|bearer|credential",
    r"commit|sha\d|md5|checksum|digest|uuid|id\b|version|http",
    "example|sample|dummy|placeholder|test",
)
# Path fragments that indicate tests or documentation, and configuration files, respectively.
_PATH_PATTERNS = (
    r"test|fixture|example|sample|docs?\b|\.md\b|\.lock\b",
    r"\.env\b|conf|setting|secret|credential|deploy",
)

_CHARACTER_CLASSES = ("[a-z]", "[A-Z]", "[0-9]", "[^a-zA-Z0-9]")
_SHORTEST_WORD, _LONGEST_WORD = 3, 8
_FINDING_COLUMNS = ("value", "before", "after", "path")


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest and the dictionary used for its word coverage feature."""

    dictionary: Sequence[str]
    forest: Forest


def find_candidates(documents: DataFrame, path_col: str = "path") -> DataFrame:
    """Return one row per candidate: ``doc_id``, ``path``, zero-based ``start``, ``value``, ``before`` and ``after``.

    ``before`` and ``after`` hold the surrounding text. Once labelled, these rows are the training data for
    :func:`train_secret_model`.
    """
    matches = documents.select(
        DOC_ID,
        F.col(path_col).cast("string").alias("path"),
        F.inline(
            bind(
                F.regexp_extract_all(TEXT, F.lit(_CANDIDATE_PATTERN), 0),
                _add_match_context,
            )
        ),
    )
    assignment_prefix = F.regexp_extract("match", f"^{_ASSIGNMENT_PATTERN}", 0)
    value = F.substr("match", F.length(assignment_prefix) + 1)
    return matches.select(
        DOC_ID,
        "path",
        (F.col("end") - F.length(value)).alias("start"),
        value.alias("value"),
        F.right(F.concat("before", assignment_prefix), F.lit(CONTEXT_CHARACTERS)).alias(
            "before"
        ),
        "after",
    )


def train_secret_model(
    findings: DataFrame,
    label_col: str = "is_secret",
    *,
    max_findings: int = 10_000,
    dictionary_size: int = 5_000,
    num_trees: int = 32,
    max_depth: int = 8,
) -> SecretModel:
    """Train a model on a class-balanced sample of at most ``max_findings`` labelled rows from :func:`find_candidates`.

    The dictionary is built from the most frequent context words in the sample. Findings without a value or a label
    are skipped, and duplicates count once. If there are no findings, the model classifies every candidate as a secret.
    """
    text_cols = (F.coalesce(name, F.lit("")).alias(name) for name in _FINDING_COLUMNS)
    valid_df = findings.select(
        *text_cols, F.col(label_col).cast("boolean").alias("label")
    ).where(F.col("value") != "")
    sample = store(sample_balanced(valid_df, "label", max_findings), "findings")
    if sample.isEmpty():
        return SecretModel([], Forest([[{"vote": 1.0}]], 1))

    word_pattern = F.lit(rf"\b[a-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}\b")
    words = sample.select(
        F.explode(
            F.regexp_extract_all(
                F.lower(F.concat_ws(" ", "before", "after")), word_pattern, 0
            )
        )
    )
    dictionary = [
        row.col
        for row in words.groupBy("col")
        .count()
        .orderBy(F.desc("count"), "col")
        .take(dictionary_size)
    ]
    examples = store(
        sample.select(_extract_features(dictionary).alias("features"), "label"),
        "features",
    )
    return SecretModel(dictionary, train_forest(examples, num_trees, max_depth))


def scan_secrets(
    documents: DataFrame,
    model: SecretModel,
    path_col: str = "path",
    min_score: float = 0.5,
) -> DataFrame:
    """Score each candidate and return its ``doc_id``, ``start``, ``length``, ``hint``, ``score`` and ``is_secret``.

    ``start`` is a zero-based character offset, and ``hint`` holds the first three characters. The full value is
    omitted, so the report is safe to share. Null or empty text yields no candidates, and a null path is treated as
    empty. Rows are scanned independently, so null ids and duplicates are preserved. Other columns are ignored, and
    empty input returns no rows.
    """
    scored = find_candidates(documents, path_col).select(
        DOC_ID,
        "start",
        F.length("value").alias("length"),
        F.left("value", F.lit(3)).alias("hint"),
        model.forest.share_of_votes(_extract_features(model.dictionary)).alias("score"),
    )
    return scored.withColumn("is_secret", F.col("score") >= min_score)


def _add_match_context(matches: Column) -> Column:
    """Return each match with its ``end`` offset and the context on both sides, stopping at adjacent matches."""
    context_length = F.lit(CONTEXT_CHARACTERS)

    def build_match_structs(gaps: Column) -> Column:
        end_offsets = prefix_sums(
            F.transform(
                matches, lambda match, index: F.length(gaps[index]) + F.length(match)
            )
        )
        return F.transform(
            end_offsets,
            lambda end, index: F.struct(
                matches[index].alias("match"),
                end.alias("end"),
                F.right(gaps[index], context_length).alias("before"),
                F.left(gaps[index + 1], context_length).alias("after"),
            ),
        )

    return F.when(
        F.size(matches) > 0,
        bind(F.split(TEXT, _CANDIDATE_PATTERN), build_match_structs),
    )


def _extract_features(dictionary: Sequence[str]) -> Column:
    value, length = F.col("value"), F.length("value")
    before, after, path = (
        F.lower(F.coalesce(name, F.lit(""))) for name in ("before", "after", "path")
    )
    transitions = (
        F.regexp_count(
            value,
            F.lit("|".join(f"{char_class}+" for char_class in _CHARACTER_CLASSES)),
        )
        - 1
    )
    features = (
        length,
        transitions / length,
        F.regexp_count(value, F.lit("(?i)[a-z](?=[0-9])|[0-9](?=[a-z])")) / length,
        F.regexp_count(value, F.lit(r"(.)(?=\1)")) / length,
        *(
            F.regexp_count(value, F.lit(char_class)) / length
            for char_class in _CHARACTER_CLASSES
        ),
        _count_covered_characters(dictionary) / length,
        *(path.rlike(pattern) for pattern in _PATH_PATTERNS),
        before.rlike(f"{_ASSIGNMENT_PATTERN}$"),
        *(before.rlike(rf"({pattern})\w*\W*$") for pattern in _CONTEXT_PATTERNS),
        *(
            F.concat_ws(" ", before, after).rlike(pattern)
            for pattern in _CONTEXT_PATTERNS
        ),
    )
    return F.array(*(feature.cast("double") for feature in features))


def _count_covered_characters(dictionary: Sequence[str]) -> Column:
    """Count the characters of ``value`` covered by dictionary words. Spark turns the long ``IN`` list into a hash set."""
    word_literals = ", ".join(
        ["''", *(f"'{word}'" for word in dictionary if word.isalpha())]
    )
    return F.expr(f"""
        aggregate(
            transform(
                regexp_extract_all(lower(value), '(?s)(?=(.{{1,{_LONGEST_WORD}}}))', 1),
                ahead -> array_max(transform(
                    sequence({_SHORTEST_WORD}, {_LONGEST_WORD}),
                    size -> if(size <= length(ahead) AND left(ahead, size) IN ({word_literals}), size, 0)
                ))
            ),
            named_struct('reach', 0, 'covered', 0),
            (so_far, size) -> named_struct(
                'reach', greatest(so_far.reach - 1, size),
                'covered', so_far.covered + if(greatest(so_far.reach - 1, size) > 0, 1, 0)
            )
        ).covered
    """)
