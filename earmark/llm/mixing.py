"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is 2.3 times its size contributes two full copies of every document. The remaining 0.3 is
sampled without replacement. Each document gets an inclusion probability proportional to its importance, and those
that reach 1 are always selected. The rest are ranked by random odds divided by inclusion odds and selected in
ascending order. Like the target, the sample size is measured in words, so it is off by at most half a document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earmark.llm.corpus import DOC_ID
from earmark.llm.expressions import unit_hash
from earmark.llm.relational import add_running_total, store

# The per-source quota table is computed on the driver and broadcast, so mixes with more sources are rejected.
MAX_SOURCES = 100_000

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

_QUOTA_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "stratum": pa.int32(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "whole_copies": pa.int64(),
        "remainder": pa.float64(),
    }
)


def cycle_weights(*pattern: float) -> Weights:
    """Return a weight function that cycles through ``pattern`` over the sources in code point order, nulls last."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def allocate_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: Fraction,
    max_copies: int,
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, capping each source at ``max_copies`` copies and redistributing the excess."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda name: sizes[name] / positive_weights[name]
    ):
        targets[source] = min(
            total * positive_weights[source] / remaining_weight,
            Fraction(max_copies * sizes[source]),
        )
        total -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


@dataclass(frozen=True)
class MixPlan:
    """Per-document copy counts from :func:`plan_mix`. Both views scan the documents once, without a shuffle."""

    _decided: DataFrame

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, source ``target``, ``taken`` and ``copies`` per input row."""
        taken = (F.col("copies") * F.col("size")).alias("taken")
        return self._decided.select(
            f"row.{DOC_ID}", "size", "source_size", "target", taken, "copies"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each input row repeated once per copy, with only its original columns."""
        return self._decided.select(
            "row", F.explode(F.array_repeat(F.lit(0), "copies"))
        ).select("row.*")


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    size: Column,
    *,
    importance: Column | None = None,
    source: str = "source",
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Compute each document's copy count so that the weighted sources add up to ``share`` of the corpus size.

    ``weights`` is a mapping from source to weight, or a function that builds one from the sorted sources. Sources
    without a positive weight are excluded, and null is treated as a separate source. Documents with a null or
    non-positive ``size`` get no copies. ``importance`` is quantized to within about 2% and defaults to 1 when missing,
    infinite or non-positive. The random odds are derived from ``seed``, id and size, so sampling is deterministic and
    rows that share these values, including null ids, are selected together. Other columns do not affect the plan,
    and empty input produces an empty mix.
    """
    inputs = _prepare_sampling_inputs(
        documents, source, size, F.lit(1.0) if importance is None else importance, seed
    )
    doc_sizes = store(inputs.drop("row"), "sizes")
    quotas = _compute_quotas(doc_sizes, weights, share, max_copies)
    eligible = doc_sizes.where(F.col("size") > 0)
    quotas = store(
        quotas.join(
            _compute_probability_scales(_join_quotas(eligible, quotas)),
            "stratum",
            "left",
        ),
        "quotas",
    )
    quotas = store(
        quotas.join(
            _compute_rank_cutoffs(_join_quotas(eligible, quotas)), "stratum", "left"
        ),
        "quotas",
    )
    is_sampled = F.coalesce(
        (_inclusion_probability() >= 1) | (_sampling_rank() <= F.col("last_rank")),
        F.lit(False),
    )
    copies = F.when(
        F.col("size") > 0, F.col("whole_copies") + is_sampled.cast("int")
    ).otherwise(0)
    return MixPlan(
        _join_quotas(inputs, quotas).withColumn("copies", copies.cast("int"))
    )


def _prepare_sampling_inputs(
    documents: DataFrame, source_col: str, size: Column, importance: Column, seed: int
) -> DataFrame:
    inputs = documents.select(
        F.struct("*").alias("row"),
        F.col(source_col).cast("string").alias("source"),
        size.cast("long").alias("size"),
        importance.cast("double").alias("importance"),
    )
    log2_importance = F.when(
        F.col("importance").between(1e-100, 1e100), F.log2("importance")
    ).otherwise(0.0)
    return inputs.select(
        "row",
        "source",
        F.greatest("size", F.lit(0)).alias("size"),
        F.pow(2.0, F.rint(log2_importance * 16) / 16).alias("importance"),
        unit_hash(F.lit(seed), f"row.{DOC_ID}", "size").alias("draw"),
    )


def _compute_quotas(
    doc_sizes: DataFrame, weights: Weights, share: float, max_copies: int
) -> DataFrame:
    sizes = dict(
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"a mix has at most {MAX_SOURCES} sources")
    sources = sorted(sizes, key=lambda name: (name is None, name))
    total = Fraction(share) * sum(sizes.values())
    targets = allocate_capped_targets(
        sizes, weights(sources) if callable(weights) else weights, total, max_copies
    )
    rows = []
    for stratum, name in enumerate(sources):
        whole_copies, remainder = divmod(targets[name], max(sizes[name], 1))
        quota = (
            name,
            stratum,
            sizes[name],
            float(targets[name]),
            whole_copies,
            float(remainder),
        )
        rows.append(dict(zip(_QUOTA_SCHEMA.names, quota)))
    return doc_sizes.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _QUOTA_SCHEMA)
    )


def _join_quotas(df: DataFrame, quotas: DataFrame) -> DataFrame:
    return df.join(
        F.broadcast(quotas), F.col("source").eqNullSafe(F.col("name")), "left"
    )


def _inclusion_probability() -> Column:
    return F.least(F.col("scale") * F.col("importance"), F.lit(1.0))


def _sampling_rank() -> Column:
    """Return the Pareto ranking key: random odds divided by inclusion odds, mapped monotonically to [0, 1]."""
    numerator = F.col("draw") * (1 - _inclusion_probability())
    return numerator / (numerator + (1 - F.col("draw")) * _inclusion_probability())


def _compute_probability_scales(documents: DataFrame) -> DataFrame:
    """Compute each source's importance scale factor so that the expected sample size equals the remainder.

    Each importance level yields a candidate factor by assuming that all documents above it have probability 1. A wrong
    assumption can only underestimate the factor, so the maximum is the correct one.
    """
    levels = documents.groupBy("stratum", "remainder", "importance").agg(
        F.sum("size").alias("size")
    )
    source_window = Window.partitionBy("stratum")
    certain_size = F.sum("size").over(
        source_window.orderBy(F.desc("importance"))
    ) - F.col("size")
    weighted_size = F.sum(F.col("size") * F.col("importance")).over(
        source_window.orderBy("importance")
    )
    factors = levels.select(
        "stratum", ((F.col("remainder") - certain_size) / weighted_size).alias("scale")
    )
    return factors.groupBy("stratum").agg(F.max("scale").alias("scale"))


def _compute_rank_cutoffs(documents: DataFrame) -> DataFrame:
    """Find each source's rank cutoff that minimizes sample size error, omitting sources where an empty sample is best."""
    is_certain = _inclusion_probability() >= 1
    remaining_budget = F.first("remainder") - F.sum(
        F.when(is_certain, F.col("size")).otherwise(0)
    )
    budgets = F.broadcast(
        documents.groupBy("stratum").agg(remaining_budget.alias("room"))
    )
    candidates = documents.where(~is_certain & (_inclusion_probability() > 0)).select(
        "stratum", "size", _sampling_rank().alias("rank")
    )
    running_totals = add_running_total(
        candidates, "stratum", "rank", F.col("size"), "filled", ties_together=True
    )
    cutoff = F.struct(
        F.abs(F.col("filled") - F.col("room")).alias("miss"),
        F.col("rank").alias("last_rank"),
    )
    best_cutoffs = (
        running_totals.join(budgets, "stratum")
        .groupBy("stratum", "room")
        .agg(F.min(cutoff).alias("best"))
    )
    return best_cutoffs.where(F.col("best.miss") < F.col("room")).select(
        "stratum", "best.last_rank"
    )
