"""Gold job: incrementally refresh the six analytics tables from silver."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import cache, partial

from pyspark.sql import DataFrame, Observation

from backboard.operators.gold import GOLD_TABLES, SILVER_INPUT_COLUMNS
from backboard.session import coalesce_scan, run_concurrently
from backboard.sources.catalog import refresh_registered_tables
from backboard.sources.lake import Gold, Silver
from backboard.sources.layout import KeyScope, layout_by_run

log = logging.getLogger(__name__)


def silver_to_gold(
    silver: Silver,
    gold: Gold,
    tables: Sequence[str] = tuple(GOLD_TABLES),
    rebuild: bool = False,
) -> dict[str, int]:
    """Replace the runs that changed in silver since each table's last write. Returns their row counts per table.

    Each table tracks its own high-water mark, so after an interruption or failed write the next call
    processes only the remaining work. New tables, or all ``tables`` if ``rebuild`` is set, get a full
    refresh from silver. Tables are written concurrently.
    """
    if not silver.table.exists():
        raise FileNotFoundError(f"There is no silver table at {silver.table.path}.")
    latest_position = silver.changes.latest()
    get_changed_runs = cache(
        partial(silver.changes.runs_between, up_to=latest_position)
    )

    @cache
    def get_changed_scope(position: int, per_shot: bool) -> KeyScope:
        return layout_by_run(per_shot=per_shot).locate(get_changed_runs(position))

    @cache
    def read_changed_shots(position: int) -> DataFrame:
        shots = (
            silver.table.read_matching(get_changed_scope(position, True))
            if position
            else silver.read()
        )
        return cache_stack.enter_context(_cache_shots(shots))

    write_tasks = {}
    with ExitStack() as cache_stack:
        for name in tables:
            position = gold.progress(name).position()
            if rebuild or position == 0:
                write_tasks[name] = partial(
                    _write_gold_table,
                    gold,
                    name,
                    latest_position,
                    None,
                    read_changed_shots(0),
                )
            elif position != latest_position:
                runs = get_changed_scope(position, gold.tables[name].layout.per_shot)
                write_tasks[name] = partial(
                    _write_gold_table,
                    gold,
                    name,
                    latest_position,
                    runs,
                    read_changed_shots(position),
                )
        row_counts = dict.fromkeys(tables, 0) | dict(
            zip(write_tasks, run_concurrently(silver.spark, list(write_tasks.values())))
        )
    log.info("Rows written to gold: %s", row_counts)
    return row_counts


@contextmanager
def _cache_shots(shots: DataFrame) -> Iterator[DataFrame]:
    """Cache the columns of ``shots`` that gold needs within the context, to avoid rescanning silver for each table."""
    cached = coalesce_scan(shots.select(*SILVER_INPUT_COLUMNS)).persist()
    try:
        cached.count()
        yield cached
    finally:
        cached.unpersist()


def _write_gold_table(
    gold: Gold, name: str, position: int, runs: KeyScope | None, shots: DataFrame
) -> int:
    """Build and write a table from ``shots`` for ``runs``, or for all runs if None. Returns their row count."""
    table = gold.tables[name]
    df = GOLD_TABLES[name](shots)
    observation = Observation()
    if runs is None:
        table.overwrite(df, observation)
    else:
        table.replace(runs, df, observation)
    refresh_registered_tables(gold, name, runs and runs.folders)
    gold.progress(name).move_to(position)
    return observation.get["rows"]
