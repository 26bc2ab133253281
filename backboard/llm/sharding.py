"""Even shards that keep linked documents together, with built-in functions only.

The method is balanced label propagation (after Ugander and Backstrom, 2013). Linked documents start
in random shards. In each round they ask for the shard that holds most of their neighbours, each
shard admits the best requests up to its quota, and of two admitted neighbours only one moves, so
every round lowers the number of cut links. Documents without links then fill the room that is left,
the large ones first, so that the small ones can even out what those leave uneven.

Only figures per shard are collected. Votes are counted on each partition before they are shuffled,
and running sums are sliced, so a document or shard may have any share of the links.
Ties fall by hash and id, and other columns pass through unless a result takes their name.
"""

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from backboard.operators.joins import skew_safe_join, matching
from backboard.operators.ordering import (
    count_before,
    descending_sort_key,
    sum_before,
    with_running_aggregates,
)
from backboard.session import stage

PROPAGATION_ROUNDS = 8
# A row is small if a shard could hold this many of its size.
SMALL_ROWS_PER_SHARD = 100


def build_group_edges(items: DataFrame, group: str) -> DataFrame:
    """Links ``(doc_id, other_id)`` from each document to the first with the same ``group``; null is no group."""
    members = items.select("doc_id", F.col(group).alias("group")).dropna()
    firsts = members.groupBy("group").agg(
        F.min("doc_id").alias("other_id"), F.count("*").alias("members")
    )
    linked = skew_safe_join(members, firsts.filter("members > 1"), ["group"])
    return linked.filter("doc_id != other_id").select("doc_id", "other_id")


def assign_balanced_shards(
    items: DataFrame, links: DataFrame, shards: int, rounds: int = PROPAGATION_ROUNDS
) -> DataFrame:
    """Add ``shard``, from 0, and ``slot``, which numbers each shard's rows from 0 by ``doc_id``.

    ``items`` has ``doc_id`` and an integer ``size``; leave the texts out, as its columns are shuffled.
    ``links`` has ``doc_id`` and ``other_id``. Propagation ends when nothing moves, or after ``rounds``.

    Each shard's total size is within 1% of the mean if there are enough small rows to even out the
    large ones, and never further off than that plus the largest size. If all sizes are 1, counts are at
    most one apart. Balance comes first, so a group larger than a shard is split. Every row is placed:
    null and negative sizes count as 0, rows with one id move together, and null ids have no links.
    Links that repeat, loop or name an unknown document are ignored. No rows give no rows.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    items = items.drop("shard", "slot")
    # Parquet cannot hold two columns of one name, so they are stored under their numbers.
    by_number = StructType(
        [
            StructField(f"_{place}", field.dataType)
            for place, field in enumerate(items.schema)
        ]
    )
    rows = stage(
        items.select(
            "doc_id",
            F.greatest(F.col("size").cast("long"), F.lit(0)).alias("size"),
            F.monotonically_increasing_id().alias("row"),
            F.struct("*").cast(by_number).alias("item"),
        )
    )
    [(total,)] = rows.agg(F.zeroifnull(F.sum("size"))).collect()
    capacities = [
        total * (shard + 1) // shards - total * shard // shards
        for shard in range(shards)
    ]

    both_ways = "stack(2, doc_id, other_id, other_id, doc_id) AS (doc_id, other_id)"
    edges = stage(links.filter("doc_id != other_id").selectExpr(both_ways).distinct())
    nodes = (
        matching(rows, edges.select("doc_id").distinct())
        .groupBy("doc_id")
        .agg(F.sum("size").alias("size"))
    )
    labels = _propagate_labels(nodes, edges, capacities, rounds)

    placed = _rebalance_shards(
        skew_safe_join(rows, labels.drop("size"), ["doc_id"], "left"), capacities
    )
    numbered = with_running_aggregates(
        placed, ["shard"], ["doc_id", "size", "row"], slot=count_before(F.lit(True))
    )
    return numbered.select("item.*", "shard", "slot").toDF(
        *items.columns, "shard", "slot"
    )


def find_cut_edges(placement: DataFrame, links: DataFrame) -> DataFrame:
    """The distinct links whose two documents are not in one and the same shard."""
    shards = placement.select("doc_id", "shard").distinct()
    ends = skew_safe_join(
        links.select("doc_id", "other_id").dropna(), shards, ["doc_id"]
    )
    ends = skew_safe_join(ends, shards.toDF("other_id", "other_shard"), ["other_id"])
    return ends.filter("shard != other_shard").select("doc_id", "other_id").distinct()


def allocate_by_water_filling(room: list[int], amount: int) -> list[int]:
    """Split ``amount``, at most the sum of ``room``, so that the greatest room that is left is as small as can be."""

    def above(level: int) -> list[int]:
        return [max(free - level, 0) for free in room]

    level = bisect_left(
        range(max(room)), True, key=lambda level: sum(above(level)) <= amount
    )
    shares = above(level)
    at_level = [shard for shard, free in enumerate(room) if free >= level]
    for shard in at_level[: amount - sum(shares)]:
        shares[shard] += 1
    return shares


def _propagate_labels(
    nodes: DataFrame, edges: DataFrame, capacities: list[int], rounds: int
) -> DataFrame:
    """Give each node a ``shard``, and the number of neighbours that it last counted there (``ties``)."""
    first_shard = F.pmod(F.xxhash64("doc_id"), F.lit(len(capacities))).cast("int")
    labels = stage(
        nodes.withColumns({"shard": first_shard, "ties": F.lit(0).cast("long")})
    )
    for turn in range(rounds):
        wishes = stage(_propose_moves(labels, edges, turn))
        admitted = stage(_admit(wishes, capacities))
        if admitted.isEmpty():
            return wishes.select(*labels.columns)
        labels = stage(_apply_moves(wishes, admitted, edges))
    return labels


def _propose_moves(labels: DataFrame, edges: DataFrame, turn: int) -> DataFrame:
    """Add ``target``, the shard with most of a node's neighbours, and the ``gain`` in uncut links from moving there."""
    heard = skew_safe_join(
        edges, labels.selectExpr("doc_id AS other_id", "shard"), ["other_id"]
    )
    own = labels.selectExpr("doc_id", "shard", "0 AS votes", "size")
    tally = (
        own.unionByName(
            heard.selectExpr("doc_id", "shard", "1 AS votes"), allowMissingColumns=True
        )
        .groupBy("doc_id", "shard")
        .agg(F.sum("votes").alias("votes"), F.max("size").alias("own_size"))
    )
    at_home = F.col("own_size").isNotNull()
    # Ties fall differently in each round, so that a full shard is not asked again and again.
    preference = F.struct("votes", F.xxhash64("doc_id", "shard", F.lit(turn)))
    return (
        tally.groupBy("doc_id")
        .agg(
            F.max("own_size").alias("size"),
            F.max(F.when(at_home, F.col("shard"))).alias("shard"),
            F.max(F.when(at_home, F.col("votes"))).alias("ties"),
            F.max_by("shard", preference).alias("target"),
            F.max("votes").alias("most"),
        )
        .filter("size IS NOT NULL")
        .selectExpr("doc_id", "size", "shard", "ties", "target", "most - ties AS gain")
    )


def _admit(wishes: DataFrame, capacities: list[int]) -> DataFrame:
    """The requests that fit their target's quota, highest gain first.

    A shard's quota is its free room, plus what it can trade with each shard that it has requests for.
    """
    size = F.col("size")
    shard = F.col("shard")
    target = F.col("target")
    requests = wishes.filter("gain > 0")
    upward, downward = (
        F.sum(F.when(way, size).otherwise(0))
        for way in (shard < target, shard > target)
    )
    trades = requests.groupBy(F.sort_array(F.array(shard, target)).alias("pair")).agg(
        (-F.least(upward, downward)).alias("size")
    )
    loads = wishes.select(shard, size).union(trades.select(F.explode("pair"), size))
    queue = with_running_aggregates(
        requests,
        ["target"],
        [descending_sort_key("gain"), "size", "doc_id"],
        ahead=sum_before(size),
    )
    fits = (
        F.zeroifnull("ahead") + size
        <= _long_array_literal(_remaining_capacity(loads, capacities))[target]
    )
    return queue.filter(fits).select("doc_id", "gain")


def _apply_moves(wishes: DataFrame, admitted: DataFrame, edges: DataFrame) -> DataFrame:
    """Move the admitted nodes, but for those with an admitted neighbour that gains more or has a greater id."""
    yielding = (
        skew_safe_join(edges, admitted, ["doc_id"])
        .groupBy(F.least("doc_id", "other_id"), F.greatest("doc_id", "other_id"))
        .agg(
            F.count("*").alias("movers"),
            F.min(F.struct("gain", "doc_id")).alias("weaker"),
        )
        .filter("movers = 2")
        .selectExpr("weaker.doc_id", "false AS moves")
    )
    votes = admitted.selectExpr("doc_id", "true AS moves").union(yielding)
    decisions = votes.groupBy("doc_id").agg(F.bool_and("moves").alias("moves"))
    return wishes.join(decisions, "doc_id", "left").selectExpr(
        "doc_id",
        "size",
        "if(moves, target, shard) AS shard",
        "if(moves, ties + gain, ties) AS ties",
    )


def _rebalance_shards(rows: DataFrame, capacities: list[int]) -> DataFrame:
    """Free the loosest rows of overfull shards, then deal all rows without a shard into the remaining room."""
    size = F.col("size")
    shard = F.col("shard")
    ahead = F.zeroifnull("ahead")
    rows = stage(rows)
    room = _remaining_capacity(rows, capacities)
    if min(room) < 0:
        overfull = F.coalesce(_long_array_literal(room)[shard] < 0, F.lit(False))
        order = [descending_sort_key("ties"), "doc_id", "size", "row"]
        ranked = with_running_aggregates(
            rows.filter(overfull), ["shard"], order, ahead=sum_before(size)
        )
        trimmed = stage(
            ranked.withColumn(
                "shard",
                F.when(ahead + size <= _long_array_literal(capacities)[shard], shard),
            )
        )
        rows = rows.filter(~overfull).unionByName(trimmed.drop("ahead"))
        room = _remaining_capacity(rows, capacities)

    large = shard.isNull() & (size > capacities[0] // SMALL_ROWS_PER_SHARD)
    [(large_total,)] = rows.filter(large).agg(F.sum(size)).collect()
    if large_total:
        rows = _assign_by_quota(
            rows, large, allocate_by_water_filling(room, large_total)
        )
        room = _remaining_capacity(rows, capacities)
    return _assign_by_quota(
        rows, shard.isNull(), allocate_by_water_filling(room, sum(room))
    )


def _assign_by_quota(rows: DataFrame, chosen: Column, shares: list[int]) -> DataFrame:
    """Lay the ``chosen`` rows end to end in random order, and give each to the shard whose share holds its middle."""
    size = F.col("size")
    line = with_running_aggregates(
        rows.filter(chosen),
        [],
        [F.xxhash64("doc_id"), "size", "row"],
        ahead=sum_before(size),
    )
    middle = F.zeroifnull("ahead") + F.shiftright(size, 1)
    dealt = line.withColumn(
        "shard",
        F.size(
            F.filter(
                _long_array_literal(list(accumulate(shares[:-1]))),
                lambda end: end <= middle,
            )
        ),
    )
    return stage(rows.filter(~chosen).unionByName(dealt.drop("ahead")))


def _remaining_capacity(rows: DataFrame, capacities: list[int]) -> list[int]:
    loads = dict(rows.groupBy("shard").agg(F.sum("size")).collect())
    return [capacity - loads.get(shard, 0) for shard, capacity in enumerate(capacities)]


def _long_array_literal(values: list[int]) -> Column:
    return F.from_json(F.lit(str(values)), "array<long>")
