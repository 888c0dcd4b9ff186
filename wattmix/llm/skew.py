"""Joins that handle data skew, where one join key may account for a large share of the rows."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from wattmix.operators.lookups import is_small

HOT_ROWS = 1000
MAX_HOT_KEYS = 256


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which also caps the salts per hot key."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    tallies: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join, salting hot keys by a hash of ``spread_by`` to spread them across tasks.

    Rows of ``df`` are counted per key first, unless ``tallies`` provides a precomputed ``count``.
    Only the top ``MAX_HOT_KEYS`` keys are salted; any other key has a small share of the rows.
    """
    tallies = df.groupBy(key).count() if tallies is None else tallies
    hot_keys = (
        tallies.filter(col("count") > HOT_ROWS)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return df.join(lookup, key, how)
    fanout = min(
        get_shuffle_partitions(df.sparkSession),
        math.ceil(hot_keys[0]["count"] / HOT_ROWS),
    )
    num_salts = when(col(key).isin([row[key] for row in hot_keys]), fanout).otherwise(1)
    salted_df = df.withColumn("salt", pmod(F.hash(spread_by), num_salts))
    replicated_lookup = lookup.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup, [key, "salt"], how).drop("salt")


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized lookup table with unique keys: broadcast if small, salted otherwise."""
    if is_small(lookup):
        return df.join(broadcast(lookup), key, how)
    return salted_join(df, lookup, key, spread_by, how)
