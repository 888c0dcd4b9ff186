"""Upstream totals for each dam in a hydro cascade.

Every plant links to at most one plant downstream, so a river is a tree, or ends in a cycle if the
register is wrong. Listing each plant's upstream plants would be quadratic in a river's length.
Totals are instead propagated downstream by pointer doubling: each iteration doubles the distance
covered and keeps one row per plant, so the iteration count is logarithmic in the longest path.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    nullif,
    zeroifnull,
)

from wattmix.functions.arithmetic import positive_or_null
from wattmix.sources.scratch import materialize
from wattmix.vocabulary import HYDRO

_BASE_COLUMNS = ("plant_id", "source", "link", "own_kw")
# Cycles are split into segments of this many plants to bound the size of window partitions.
_STRETCH = 4096


def _pointer_doubling_step(plants: DataFrame) -> DataFrame:
    """Extend each plant's state from ``span`` links in both directions to twice that distance.

    The upstream state is the ``plants``, ``kw`` and ``depth`` within range, including the plant itself.
    The downstream state is ``jump``, the plant ``span`` links away, the ``lowest`` id before it, and
    the distance ``to_lowest``. On a cycle, the last two become the cycle's id and a position in it.
    """
    upstream = (
        plants.filter("jump IS NOT NULL")
        .groupBy(expr("jump AS plant_id"))
        .agg(
            expr(
                "struct(sum(plants) AS plants, sum(kw) AS kw, max(depth) AS depth) AS far"
            )
        )
    )
    downstream = plants.selectExpr(
        "plant_id AS target", "struct(jump, lowest, to_lowest) AS ahead"
    )
    # Plants at the end of their path join to themselves, to avoid skew from null join keys.
    join_condition = expr("coalesce(jump, plant_id) = target")
    return (
        plants.join(upstream, "plant_id", "left")
        .join(downstream, join_condition, "left")
        .selectExpr(
            *_BASE_COLUMNS,
            "span * 2 AS span",
            "plants + zeroifnull(far.plants) AS plants",
            "kw + zeroifnull(far.kw) AS kw",
            "greatest(depth, far.depth + span) AS depth",
            "ahead.jump",
            "least(lowest, ahead.lowest) AS lowest",
            "if(ahead.lowest < lowest, ahead.to_lowest + span, to_lowest) AS to_lowest",
            "far IS NOT NULL AS reached",
            "ahead.lowest < lowest AS renamed",
        )
    )


def _traverse_links(register: DataFrame) -> tuple[DataFrame, bool]:
    """Iterate until only plants on cycles are ``reached``; return the plants and whether cycles exist."""
    plants = (
        register.withColumn("link", nullif("downstream_plant_id", "plant_id"))
        .withColumn("own_kw", zeroifnull(positive_or_null("capacity_kw")))
        .selectExpr(
            *_BASE_COLUMNS,
            "1L AS span",
            "1L AS plants",
            "own_kw AS kw",
            "0L AS depth",
            "link AS jump",
            "plant_id AS lowest",
            "0L AS to_lowest",
        )
    )
    finished, prev_reached_count = [], None
    while True:
        observation = Observation()
        doubled = _pointer_doubling_step(plants).observe(
            observation,
            count_if("reached").alias("reached"),
            count_if(col("reached") & col("renamed")).alias("renamed"),
        )
        plants = materialize(doubled, "cascade")
        reached_count = observation.get["reached"]
        relabelled_count = observation.get["renamed"]
        if reached_count == 0 or (
            reached_count == prev_reached_count and relabelled_count == 0
        ):
            return reduce(DataFrame.union, finished, plants), reached_count > 0
        # Plants with no outgoing or incoming pointer are final, so exclude them from later iterations.
        finished.append(plants.filter("jump IS NULL AND NOT reached"))
        plants = plants.filter("jump IS NOT NULL OR reached")
        prev_reached_count = reached_count


def _cycle_totals(plants: DataFrame) -> DataFrame:
    """Recompute totals for plants on cycles, where pointer doubling counts plants more than once.

    Everything that drains into a cycle is upstream of all its members. The longest chain to a member
    enters the cycle either behind it, or ahead of it and then wraps around through the lowest id.
    """
    tributaries = (
        plants.filter("NOT reached")
        .groupBy(col("link").alias("plant_id"))
        .agg(
            F.sum("plants").alias("side_plants"),
            F.sum("kw").alias("side_kw"),
            (F.max("depth") + 1).alias("side_depth"),
        )
    )
    cycle_members = (
        plants.filter("reached")
        .join(tributaries, "plant_id", "left")
        .withColumns(
            {
                "stretch": floor(col("to_lowest") / _STRETCH),
                "chain": col("to_lowest") + zeroifnull("side_depth"),
            }
        )
    )

    def max_chain_behind_and_ahead(
        partition_cols: list[str], order_col: str
    ) -> tuple[Column, Column]:
        preceding = Window.partitionBy(partition_cols).rowsBetween(
            Window.unboundedPreceding, -1
        )
        behind_window = preceding.orderBy(desc(order_col))
        ahead_window = preceding.orderBy(order_col)
        return F.max("chain").over(behind_window), F.max("chain").over(ahead_window)

    cycle_window = Window.partitionBy("lowest")
    far_behind, far_ahead = max_chain_behind_and_ahead(["lowest"], "stretch")
    segments = (
        cycle_members.groupBy("lowest", "stretch")
        .agg(
            count("*").alias("length"),
            F.sum(zeroifnull("side_plants") + 1).alias("plants"),
            F.sum(zeroifnull("side_kw") + col("own_kw")).alias("kw"),
            F.max("chain").alias("chain"),
        )
        .select(
            "lowest",
            "stretch",
            *[
                F.sum(name).over(cycle_window).alias(name)
                for name in ("length", "plants", "kw")
            ],
            far_behind.alias("far_behind"),
            far_ahead.alias("far_ahead"),
        )
    )
    near_behind, near_ahead = max_chain_behind_and_ahead(
        ["lowest", "stretch"], "to_lowest"
    )
    chain_from_behind = greatest("chain", near_behind, "far_behind")
    chain_from_ahead = greatest(near_ahead, "far_ahead") + col("length")
    return (
        cycle_members.drop("plants", "kw")
        .join(segments, ["lowest", "stretch"])
        .withColumn(
            "depth", greatest(chain_from_behind, chain_from_ahead) - col("to_lowest")
        )
        .select(plants.columns)
    )


def upstream_totals(register: DataFrame, source: str = HYDRO) -> DataFrame:
    """Return the upstream plant count, upstream MW and longest chain for each plant of ``source``.

    Upstream plants of any source are counted, each once. No plant is upstream of itself, and a link
    to an unregistered plant ends the path.
    """
    plants, has_cycles = _traverse_links(register)
    if has_cycles:
        plants = plants.filter("NOT reached").unionByName(_cycle_totals(plants))
    return plants.filter(col("source") == source).select(
        "plant_id",
        (col("plants") - 1).alias("upstream_plants"),
        ((col("kw") - col("own_kw")) / 1000).alias("upstream_mw"),
        col("depth").cast("int").alias("longest_chain"),
    )
