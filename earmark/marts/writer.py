"""Build and write marts in stages."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame

from earmark.concurrency import run_concurrently
from earmark.marts.builder import MartBuilder
from earmark.preparation.usage import Usage
from earmark.schema import MART_NAMES
from earmark.sources.mart_store import MartStore

log = logging.getLogger(__name__)

# The recommender depends on the user marts, so they are published first.
STAGES = (
    ("user_content_mart", "user_genre_mart", "user_mart"),
    ("content_mart", "daily_user_mart"),
)

StageListener = Callable[[Sequence[str]], None]


def validate_mart_names(mart_names: Collection[str]) -> None:
    """Raise ``ValueError`` if any name is not in ``MART_NAMES``."""
    unknown = sorted(set(mart_names) - set(MART_NAMES))
    if unknown:
        raise ValueError(
            f"unknown mart {', '.join(unknown)}; choose from {', '.join(MART_NAMES)}"
        )


def write_marts(
    usage: Usage,
    store: MartStore,
    mart_names: Collection[str] = MART_NAMES,
    *,
    run_id: str | None = None,
    after_stage: StageListener | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the named marts in ``store`` and return the written tables.

    A run that fails at any point can be recovered by rerunning it. A retry with the same ``run_id`` skips the marts
    already written. ``after_stage`` is called with the names of the marts written in each stage, for example to
    trigger downstream jobs.
    """
    validate_mart_names(mart_names)
    written = {
        mart: store.read(mart)
        for mart in mart_names
        if run_id and store.is_from_run(mart, run_id)
    }
    if written:
        log.info(
            "keeping %s from an earlier attempt of run %s", ", ".join(written), run_id
        )
    pending = set(mart_names) - set(written)
    play_based_marts = pending - {"daily_user_mart"}
    if play_based_marts:
        usage.catalog.require_median()
    builder = MartBuilder(usage)
    with ExitStack() as stack:
        if len(pending) > 1:
            builder = MartBuilder(stack.enter_context(usage.gathered()))
            builder = stack.enter_context(
                builder.sharing_plays(bool(pending & {"user_genre_mart", "user_mart"}))
            )
        for stage in STAGES:
            if names := [mart for mart in stage if mart in pending]:
                written |= run_concurrently(
                    store.spark,
                    lambda mart: store.write(mart, builder.build(mart), run_id),
                    names,
                )
                log.info("published %s under %s", ", ".join(names), store.root)
                if after_stage:
                    after_stage(names)
    return written
