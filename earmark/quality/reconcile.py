"""Reconciliation checks across the stored marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.functions.measures import total
from earmark.operators.frames import union_all
from earmark.schema import TITLE, USER
from earmark.sources.mart_store import MartStore, hours_column

TOLERANCE_HOURS = 0.0001

_MARTS_BY_KEY = {USER: ("user_mart", "daily_user_mart"), TITLE: ("content_mart",)}


def reconcile(store: MartStore, tolerance: float = TOLERANCE_HOURS) -> DataFrame:
    """Reconcile hours per user or title in the user, daily user and content marts against the user-content mart.

    Marts from the same completed run always match, so missing keys or mismatched hours indicate a mix of stale and
    current marts. The genre mart is excluded because it counts each hour once per genre.
    """
    return union_all(
        _reconcile_by_key(store, marts, key, tolerance)
        for key, marts in _MARTS_BY_KEY.items()
    )


def _reconcile_by_key(
    store: MartStore, marts: Sequence[str], key: str, tolerance: float
) -> DataFrame:
    """Return one summary row per mart, using a single shuffle on ``key``. Side 0 is the user-content mart."""
    marts_by_side = dict(enumerate(["user_content_mart", *marts]))
    combined_df = union_all(
        store.read(mart).select(
            key, F.col(hours_column(mart)).alias("hours"), F.lit(side).alias("side")
        )
        for side, mart in marts_by_side.items()
    )
    totals_df = combined_df.groupBy(key).agg(
        *(
            F.bool_or(F.col("side") == side).alias(f"on_{side}")
            for side in marts_by_side
        ),
        *(
            total(F.when(F.col("side") == side, F.col("hours"))).alias(f"hours_{side}")
            for side in marts_by_side
        ),
    )

    def summarize(side: int) -> Column:
        in_source = F.col("on_0")
        in_target = F.col(f"on_{side}")
        diff = F.abs(F.col("hours_0") - F.col(f"hours_{side}"))
        return F.struct(
            F.lit(marts_by_side[side]).alias("mart"),
            F.count_if(in_source | in_target).alias("keys_checked"),
            F.count_if(in_source != in_target).alias("keys_one_sided"),
            F.count_if(in_source & in_target & (diff > tolerance)).alias(
                "keys_differing"
            ),
        )

    return totals_df.select(
        F.array(*map(summarize, range(1, len(marts_by_side)))).alias("verdicts")
    ).select(F.inline("verdicts"))
