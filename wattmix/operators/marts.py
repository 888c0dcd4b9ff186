"""Aggregate tables for reports, dashboards and BI tools.

Each starts with a partial aggregation, which reduces even a skewed source to a few rows per task.
Joins and windows then process only one row per period and label, regardless of the fact count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    format_string,
    grouping_id,
    zeroifnull,
)

from wattmix.functions.arithmetic import add_share, exact_sum, percent
from wattmix.functions.dates import in_year_range
from wattmix.operators.cleaning import (
    classify_source,
    filter_with_period,
    filter_by_taxonomy,
)
from wattmix.vocabulary import NEW_RENEWABLES

ANNUAL_SCHEMA = """
    year int, source string, source_type string, source_group string, total_gwh double,
    share_pct double, is_renewable boolean"""


def energy_totals(facts: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the exact ``gwh`` total grouped by ``keys``, excluding facts without a period."""
    return filter_with_period(facts).groupBy(*keys).agg(exact_sum("gwh").alias("gwh"))


def annual_totals(facts: DataFrame) -> DataFrame:
    """Return ``total_gwh`` per year and source."""
    return energy_totals(facts, "year", "source").withColumnRenamed("gwh", "total_gwh")


def annual_shares(totals: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Add the source classification and each source's share of the year to annual totals."""
    return add_share(classify_source(totals, taxonomy), "total_gwh", ["year"], digits=2)


def annual_by_source(facts: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Build the annual mart: yearly energy and share per source. Partial years aren't adjusted."""
    return annual_shares(annual_totals(facts), taxonomy).select(
        "year",
        "source",
        "source_type",
        "source_group",
        "total_gwh",
        "share_pct",
        "is_renewable",
    )


def new_renewables_growth(
    facts: DataFrame,
    taxonomy: DataFrame,
    source_group: str = NEW_RENEWABLES,
    lag: int = 12,
) -> DataFrame:
    """Build the growth mart: monthly energy per source in a group and its change over ``lag`` rows.

    Missing months aren't filled, so after a gap the comparison spans more than a year.
    """
    group_sources = taxonomy.filter(col("source_group") == source_group)
    monthly = energy_totals(
        filter_by_taxonomy(facts, group_sources), "year", "month", "source"
    )
    lagged_gwh = F.lag("gwh", lag).over(
        Window.partitionBy("source").orderBy("year", "month")
    )
    return (
        monthly.withColumn("earlier", lagged_gwh)
        .withColumn("year_month", format_string("%04d-%02d", "year", "month"))
        .withColumn("yoy_pct", percent("gwh - earlier", "earlier", digits=2))
        .select("year_month", "year", "month", "source", "gwh", "yoy_pct")
        .orderBy("source", "year_month")
    )


def renewable_share(
    totals: DataFrame, keys: list[str], gwh_col: str, digits: int
) -> DataFrame:
    """Return renewable energy and its percentage per key, omitting keys without a renewable row."""
    return (
        totals.groupBy(keys)
        .agg(
            exact_sum(f"if(is_renewable, {gwh_col}, NULL)").alias("renewable_gwh"),
            exact_sum(gwh_col).alias("all_gwh"),
        )
        .filter("renewable_gwh IS NOT NULL")
        .withColumn("renewable_pct", percent("renewable_gwh", "all_gwh", digits))
        .drop("all_gwh")
    )


def renewable_mix(annual: DataFrame, digits: int = 2) -> DataFrame:
    """Build the mix mart from the annual mart. Nuclear and unknown sources aren't renewable."""
    return renewable_share(annual, ["year"], "total_gwh", digits)


def monthly_share(facts: DataFrame) -> DataFrame:
    """Return each source's monthly energy and share of the mix."""
    monthly = energy_totals(facts, "year", "month", "source")
    return add_share(monthly, "gwh", ["year", "month"], digits=2)


def latest_year(facts: DataFrame) -> DataFrame:
    """Filter facts to the latest year, which is collected first to allow predicate pushdown."""
    latest_year = facts.agg(zeroifnull(F.max("year"))).first()[0]
    return facts.filter(in_year_range("period", latest_year, latest_year))


def generation_cube(facts: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Build a cube of energy, row count and distinct plants over year, source group and subsystem.

    ``rolled_up`` is the grouping ID, with one bit per aggregated dimension (4, 2 and 1, in that
    order), which distinguishes subtotals from null subsystems. Facts are pre-aggregated by plant
    and year because the cube expands each input row into eight.
    """
    plant_years = (
        filter_with_period(facts)
        .groupBy("plant_id", "year", "source", "subsystem")
        .agg(exact_sum("gwh").alias("gwh"), count("*").alias("row_count"))
    )
    dimensions = ["year", "source_group", "subsystem"]
    return (
        classify_source(plant_years, taxonomy)
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            exact_sum("gwh").alias("gwh"),
            F.sum("row_count").alias("row_count"),
            count_distinct("plant_id").alias("plants"),
        )
        .select("rolled_up", *dimensions, "gwh", "row_count", "plants")
    )
