"""Shot location and efficiency metrics at league and player level."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backboard.functions import court, scoring
from backboard.operators.gold import summarize
from backboard.session import materialize

HEATMAP_CELL_FEET = 2
HOTSPOT_CELL_FEET = 3

PROFILE_SHARES = [
    "share_rim",
    "share_short",
    "share_long",
    "share_corner",
    "share_deep",
]


def filter_on_court(shots: DataFrame) -> DataFrame:
    """Return shots within the court bounds, including the boundary lines."""
    return shots.filter(court.in_bounds(F.col("x"), F.col("y")))


def usable_shots(shots: DataFrame) -> DataFrame:
    """Return in-bounds source shots with a valid result (0 or 1), adding ``hoop_distance``."""
    return (
        filter_on_court(shots)
        .filter(F.col("result").isin(0, 1))
        .withColumn("hoop_distance", court.hoop_distance(F.col("x"), F.col("y")))
    )


def _neighbourhood(cell_x: Column, cell_y: Column) -> Column:
    """Return an array containing a cell and its eight neighbours."""
    offsets = (-1, 0, 1)
    return F.array(
        *(
            F.struct((cell_x + dx).alias("cell_x"), (cell_y + dy).alias("cell_y"))
            for dx in offsets
            for dy in offsets
        )
    )


def build_court_heatmap(current_shots: DataFrame) -> DataFrame:
    """Compute volume, accuracy and points per shot by grid cell. Shots on the upper bounds fall in the last cells."""

    def get_cell_index(axis: str, extent: float) -> Column:
        max_index = int(extent / HEATMAP_CELL_FEET) - 1
        return (
            F.least(F.floor(F.col(axis) / HEATMAP_CELL_FEET), F.lit(max_index))
            .cast("int")
            .alias(f"cell_{axis}")
        )

    cell_keys = [get_cell_index("x", court.WIDTH), get_cell_index("y", court.LENGTH)]
    cells = materialize(
        summarize(
            filter_on_court(current_shots),
            cell_keys,
            attempts="shots",
            made="baskets",
            points="points",
        )
    )
    smoothed = (
        cells.select(
            F.inline(_neighbourhood(F.col("cell_x"), F.col("cell_y"))),
            "made",
            "attempts",
        )
        .groupBy("cell_x", "cell_y")
        .agg((F.sum("made") / F.sum("attempts")).alias("smoothed_fg_rate"))
    )
    rates = {
        "fg_rate": F.expr("made / attempts"),
        "points_per_shot": F.expr("points / attempts"),
        "attempt_share": F.col("attempts") / cells.agg(F.sum("attempts")).scalar(),
    }
    return cells.withColumns(rates).join(smoothed, ["cell_x", "cell_y"])


def compute_shooting_subtotals(current_shots: DataFrame) -> DataFrame:
    """Aggregate shots by period, zone and shot value, with all subtotals and exact distinct player and game counts.

    A cube with two distinct counts would expand every shot 24 times. To avoid this, shots are
    pre-aggregated per player and per game before the rollup.
    """
    grouping_flags = {
        "by_period": "period",
        "by_zone": "shot_zone",
        "by_value": "shot_value",
    }
    dimensions = list(grouping_flags.values())
    member_keys = ["is_game", "member_id"]
    unpivoted = current_shots.selectExpr(
        "*", "stack(2, true, game_id, false, player_id) AS (is_game, member_id)"
    )
    pre_aggregated = summarize(
        unpivoted,
        [*dimensions, *member_keys],
        attempts="shots",
        made="made",
        points="points",
    )

    grouping_sets = [
        [*subset, *member_keys]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    measures = ("attempts", "made", "points")
    subtotals = pre_aggregated.groupingSets(
        grouping_sets, *dimensions, *member_keys
    ).agg(
        *(
            (F.grouping(dimension) == 0).alias(flag)
            for flag, dimension in grouping_flags.items()
        ),
        *(F.sum(name).alias(name) for name in measures),
    )
    is_game = F.col("is_game")
    totals = {name: F.sum(F.when(is_game, F.col(name))) for name in measures}
    return subtotals.groupBy(*grouping_flags, *dimensions).agg(
        *(totals[name].alias(name) for name in measures),
        (totals["made"] / totals["attempts"]).alias("fg_rate"),
        F.count_if(~is_game & F.col("member_id").isNotNull()).alias("players"),
        F.count_if(is_game).alias("games"),
    )


def compute_points_above_expected(shots: DataFrame) -> DataFrame:
    """Compare each player's points with a leave-one-out league baseline for the same shot types and distances."""
    bucket_keys = ["worth", "feet"]
    valid_shots = (
        usable_shots(shots)
        .filter(scoring.is_valid_shot_type(F.col("shot_type")))
        .withColumns(
            {
                "worth": scoring.shot_value(F.col("shot_type")),
                "feet": F.floor("hoop_distance"),
            }
        )
    )
    # Small enough to broadcast: two shot types and fewer than 100 one-foot distance buckets give under 200 rows.
    league_totals = valid_shots.groupBy(*bucket_keys).agg(
        F.count("*").alias("all_attempts"), F.sum("result").alias("all_made")
    )
    player_totals = (
        valid_shots.filter(F.col("player_id").isNotNull())
        .groupBy("player_id", *bucket_keys)
        .agg(F.count("*").alias("attempts"), F.sum("result").alias("made"))
    )
    baseline_rate = F.expr(
        "coalesce(try_divide(all_made - made, all_attempts - attempts), all_made / all_attempts)"
    )
    return (
        player_totals.join(F.broadcast(league_totals), bucket_keys)
        .groupBy("player_id")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.sum(F.expr("made * worth")).alias("points"),
            F.sum(F.expr("attempts * worth") * baseline_rate).alias("expected_points"),
        )
        .withColumn("points_ratio", F.try_divide("points", "expected_points"))
    )


def shot_profiles(shots: DataFrame, min_attempts: int = 20) -> DataFrame:
    """Compute the share of attempts in five court areas for each player with at least ``min_attempts`` usable shots."""
    distance = F.col("hoop_distance")
    near_baseline = F.col("y") < 9
    areas = (
        distance < 4,
        (distance >= 4) & (distance < 12),
        (distance >= 12) & (distance < 22),
        (distance >= 22) & near_baseline,
        (distance >= 22) & ~near_baseline,
    )
    shares = (
        (F.count_if(area) / F.count("*")).alias(name)
        for name, area in zip(PROFILE_SHARES, areas)
    )
    return (
        usable_shots(shots)
        .filter(F.col("player_id").isNotNull())
        .groupBy("player_id")
        .agg(F.count("*").alias("attempts"), *shares)
        .filter(F.col("attempts") >= min_attempts)
    )


def shot_hotspots(shots: DataFrame, min_shots: int = 3) -> DataFrame:
    """Find each player's hotspots: clusters of adjacent grid cells with at least ``min_shots`` attempts per cell.

    Shots are pre-aggregated per cell. The grid is only 17 by 32, so any player's dense cells
    fit in one small array and can be clustered without a join.
    """
    cell_key = F.struct(
        *(
            F.floor(F.col(axis) / HOTSPOT_CELL_FEET).cast("int").alias(f"cell_{axis}")
            for axis in "xy"
        )
    )
    dense_cells = (
        usable_shots(shots)
        .filter(F.col("player_id").isNotNull())
        .groupBy("player_id", cell_key.alias("square"))
        .agg(
            F.count("*").alias("attempts"),
            F.sum("result").alias("made"),
            *(F.sum(axis).alias(axis) for axis in "xy"),
        )
        .filter(F.col("attempts") >= min_shots)
        .select(
            "player_id",
            F.struct("square.*", "attempts", "made", "x", "y").alias("cell"),
        )
    )
    initial_clusters = F.array().cast(
        f"array<array<{dense_cells.schema['cell'].dataType.simpleString()}>>"
    )
    clusters = (
        dense_cells.groupBy("player_id")
        .agg(F.collect_list("cell").alias("cells"))
        .select(
            "player_id",
            F.explode(
                F.aggregate("cells", initial_clusters, _merge_cell_into_clusters)
            ).alias("patch"),
        )
    )
    min_cell = F.array_min("patch")
    return (
        clusters.select(
            "player_id",
            min_cell["cell_x"].alias("cell_x"),
            min_cell["cell_y"].alias("cell_y"),
            "patch",
        )
        .withColumn("cell", F.explode("patch"))
        .groupBy("player_id", "cell_x", "cell_y")
        .agg(
            F.count("*").alias("cells"),
            F.sum("cell.attempts").alias("attempts"),
            F.sum("cell.made").alias("made"),
            (F.sum("cell.x") / F.sum("cell.attempts")).alias("centre_x"),
            (F.sum("cell.y") / F.sum("cell.attempts")).alias("centre_y"),
        )
    )


def _merge_cell_into_clusters(patches: Column, cell: Column) -> Column:
    """Add ``cell`` to the clusters in ``patches``, merging it with every adjacent cluster."""

    def is_adjacent(cluster: Column) -> Column:
        return F.exists(
            cluster,
            lambda other: F.greatest(
                *(F.abs(other[axis] - cell[axis]) for axis in ("cell_x", "cell_y"))
            )
            <= 1,
        )

    merged_cluster = F.concat(F.flatten(F.filter(patches, is_adjacent)), F.array(cell))
    return F.concat(
        F.filter(patches, lambda cluster: ~is_adjacent(cluster)),
        F.array(merged_cluster),
    )
