"""Skew-safe row numbers, running aggregates and top-N per group.

A standard window processes each group in a single task, which fails when one game or player has a
large share of the rows, or when the whole table is one group. This module detects skewed groups by
sampling and range-partitions them into slices of similar size. Windows run per slice and are merged
with the aggregates of preceding slices. If no group is skewed, a single standard window is used.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from backboard.operators.joins import skew_safe_join
from backboard.session import get_shuffle_partitions

MAX_SLICES = 16_384
MIN_SLICE_ROWS = 10_000
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding rows in a group, excluding the current row.

    ``over_window`` aggregates ordered values, ``over_slice`` aggregates values paired with their
    sort position, and ``merge`` combines the result for preceding slices with that of the current slice.
    """

    value: Column
    over_window: Callable[[Column], Column]
    over_slice: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def sum_before(value: Column) -> RunningAggregate:
    """Build a running sum of the preceding values, which is null if there are none."""
    return RunningAggregate(value, F.sum, lambda column, _: F.sum(column), add_known)


def count_before(condition: Column) -> RunningAggregate:
    """Build a running count of the preceding rows that satisfy ``condition``."""
    return RunningAggregate(
        condition.cast("long"),
        F.sum,
        lambda column, _: F.sum(column),
        lambda prefix, current: F.zeroifnull(prefix) + F.zeroifnull(current),
    )


def max_before(value: Column) -> RunningAggregate:
    """Build a running maximum of the preceding values, which is null if there are none."""
    return RunningAggregate(value, F.max, lambda column, _: F.max(column), F.greatest)


def last_before(value: Column) -> RunningAggregate:
    """Build a running aggregate that returns the last non-null preceding value."""
    return RunningAggregate(
        value,
        lambda column: F.last(column, ignorenulls=True),
        lambda column, position: F.max_by(column, F.when(column.isNotNull(), position)),
        lambda prefix, current: F.coalesce(current, prefix),
    )


def add_known(left: Column, right: Column) -> Column:
    """Add two values with SQL ``sum`` semantics: ignore nulls, and return null if both are null."""
    return F.coalesce(left + right, left, right)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per named aggregate, computed over the preceding rows in each ``keys`` group.

    ``order_by`` sorts ascending with nulls first and must be unique within a group. Without keys the
    whole table is one group. The input is shuffled once, but it is counted and sampled
    beforehand, so materialize it first if it is expensive to recompute.
    """
    group_hash = F.xxhash64(F.lit(0), *keys)
    sort_columns = [
        F.col(column) if isinstance(column, str) else column for column in order_by
    ]
    position = F.struct(
        group_hash.alias("group"),
        *(column.alias(f"c{index}") for index, column in enumerate(sort_columns)),
    )

    def apply_window(input_df: DataFrame, *partition_by: str) -> DataFrame:
        window = _preceding_rows_window(partition_by, order_by)
        return input_df.withColumns(
            {
                name: agg.over_window(agg.value).over(window)
                for name, agg in aggregates.items()
            }
        )

    boundaries = _compute_slice_boundaries(df.select(position.alias("position")))
    if not boundaries:
        windowed = apply_window(df, *keys)
        return windowed.withColumns(
            {
                name: agg.merge(F.lit(None), F.col(name))
                for name, agg in aggregates.items()
            }
        )

    is_skewed = F.expr(
        f"_position.group IN ({', '.join(sorted({str(boundary['group']) + 'L' for boundary in boundaries}))})"
    )
    with_position = df.withColumn("_position", position)
    partial_aggregates = apply_window(
        _with_slice_id(with_position, boundaries, is_skewed).drop("_position"),
        *keys,
        "_slice",
    )
    # Each group has one more slice than boundaries, so this yields fewer than 2 * MAX_SLICES rows.
    slice_aggregates = (
        _with_slice_id(with_position.filter(is_skewed), boundaries, F.lit(True))
        .groupBy(*keys, "_slice")
        .agg(
            *(
                agg.over_slice(agg.value, F.col("_position")).alias(name)
                for name, agg in aggregates.items()
            )
        )
    )
    preceding_slices = _preceding_rows_window(keys, ["_slice"])
    prefix_aggregates = slice_aggregates.select(
        *keys,
        "_slice",
        *(
            agg.over_window(F.col(name))
            .over(preceding_slices)
            .alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ),
    )
    return skew_safe_join(
        partial_aggregates, F.broadcast(prefix_aggregates), [*keys, "_slice"], "left"
    ).select(
        *df.columns,
        *(
            agg.merge(F.col(f"_carried_{name}"), F.col(name)).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number per group as column ``name``. See :func:`with_running_aggregates`."""
    return with_running_aggregates(
        df, keys, order_by, **{name: count_before(F.lit(True))}
    ).withColumn(name, F.col(name) + 1)


def descending_sort_key(column: str) -> Column:
    """Return a key that sorts an integer column in descending order. Unlike negation, it cannot overflow."""
    return F.bitwise_not(column)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank: str | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number in column ``rank`` if given.

    The limit is applied per input partition before the shuffle. Spark does this automatically
    for small limits; larger ones need an explicit step.
    """

    def apply_limit(
        input_df: DataFrame, partition_by: Sequence[Column | str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return input_df.withColumn("_rank", row_number).filter(F.col("_rank") <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = apply_limit(
            df.withColumn("_part", F.spark_partition_id()), [*keys, "_part"]
        ).drop("_part", "_rank")
    ranked = apply_limit(df, keys)
    return ranked.withColumnRenamed("_rank", rank) if rank else ranked.drop("_rank")


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _compute_slice_boundaries(positions: DataFrame) -> list[dict]:
    """Return up to ``MAX_SLICES`` sorted boundaries that evenly split the groups larger than one slice.

    The boundaries are embedded in the plan as a literal, so retried tasks see the same slices.
    """
    row_count = positions.count()
    num_slices = min(
        SLICES_PER_TASK * get_shuffle_partitions(positions.sparkSession),
        MAX_SLICES,
        row_count // MIN_SLICE_ROWS,
    )
    if num_slices < 2:
        return []
    sample = positions.sample(
        min(1.0, num_slices * SAMPLES_PER_SLICE / row_count), seed=0
    )
    quantiles = F.filter(
        F.sort_array(F.collect_list("position")),
        lambda _, index: index % SAMPLES_PER_SLICE == 0,
    )
    [(boundaries_json,)] = sample.agg(
        F.to_json(F.slice(quantiles, 1, MAX_SLICES))
    ).collect()
    boundaries = json.loads(boundaries_json)
    boundaries_per_group = Counter(boundary["group"] for boundary in boundaries)
    return [
        boundary
        for boundary in boundaries
        if boundaries_per_group[boundary["group"]] > 1
    ]


def _with_slice_id(
    df: DataFrame, boundaries: list[dict], is_skewed: Column
) -> DataFrame:
    """Add ``_slice``: the number of boundaries at or before a row's ``_position``, or 0 if its group is not skewed.

    The binary search is unrolled because higher-order functions do not support codegen. Each step
    is wrapped in a generator to stop the optimizer from inlining it, which would triple the expression
    size per step. The generator's inputs must come first: Spark prunes them by ordinal, and drops
    the wrong columns when it expands a preceding struct into its fields.
    """
    boundary_array = F.from_json(
        F.lit(json.dumps(boundaries)), ArrayType(df.schema["_position"].dataType)
    )
    slice_id = F.col("_slice")
    position = F.col("_position")
    df = df.withColumns({"_slice": F.lit(0), "_position": F.when(is_skewed, position)})
    other_columns = df.drop("_slice", "_position").columns
    for bit in reversed(range(len(boundaries).bit_length())):
        candidate_id = slice_id + (1 << bit)
        next_slice_id = F.when(
            position >= F.get(boundary_array, candidate_id - 1), candidate_id
        ).otherwise(slice_id)
        df = df.select(slice_id, position, *other_columns).withColumn(
            "_slice", F.explode(F.array(next_slice_id))
        )
    return df
