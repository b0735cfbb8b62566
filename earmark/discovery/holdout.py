"""Time-based holdout split for evaluating recommendations against users' later plays."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.functions.dates import as_date, date_literal
from earmark.operators.joins import adaptive_skew_join
from earmark.preparation.usage import Usage
from earmark.schema import BUSINESS_DATE, TITLE, USER
from earmark.sources.scratch import materialize

HOLDOUT_DAYS = 14


@dataclass(frozen=True)
class Holdout:
    """Distinct (user, title) pairs, split into a training ``history`` and held-out ``targets`` for its users."""

    history: DataFrame
    targets: DataFrame

    @classmethod
    def at(cls, usage: Usage, cutoff: date | str, days: int = HOLDOUT_DAYS) -> Holdout:
        """Split into history up to and including ``cutoff``, and targets first played in the ``days`` after it."""
        identified = usage.identified().until(as_date(cutoff) + timedelta(days))
        pairs = materialize(
            identified.per_pair(
                (F.min(BUSINESS_DATE) <= date_literal(cutoff)).alias("in_history")
            ),
            "holdout",
        )
        history = pairs.where(F.col("in_history")).select(USER, TITLE)
        held_out = pairs.where(~F.col("in_history")).select(USER, TITLE)
        return cls(
            history,
            materialize(
                adaptive_skew_join(held_out, history.select(USER).distinct(), [USER]),
                "targets",
            ),
        )
