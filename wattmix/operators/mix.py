"""Generation mix trends over time and across regions.

All windows, including unpartitioned ones, run over totals per period and label, never raw facts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    map_from_entries,
    max_by,
    posexplode,
    rank,
    regr_slope,
    sequence,
    struct,
    when,
)

from wattmix.functions.arithmetic import (
    add_share,
    exact_difference,
    exact_sum,
    percent,
    sum_where,
)
from wattmix.functions.dates import month_from_number, month_number
from wattmix.operators.cleaning import (
    filter_with_period,
    filter_by_taxonomy,
    filter_with_subsystem,
)
from wattmix.operators.marts import energy_totals
from wattmix.vocabulary import BIOMASS, HYDRO, LAST_YEAR, NUCLEAR, SOLAR, THERMAL, WIND

# Maps each challenger to its component sources.
CHALLENGERS = {SOLAR: (SOLAR,), WIND: (WIND,), f"{SOLAR}+{WIND}": (SOLAR, WIND)}
INCUMBENTS = (HYDRO, THERMAL, NUCLEAR, BIOMASS)


def _sum_sources_sql(*sources: str) -> str:
    return " + ".join(f"zeroifnull(by_source['{source}'])" for source in sources)


def source_crossovers(facts: DataFrame) -> DataFrame:
    """Report whether and when solar, wind and both combined overtook each traditional source.

    Only years with facts count, and a challenger is ahead if its total is strictly greater.
    """
    pairs = [
        [challenger, incumbent]
        for challenger in CHALLENGERS
        for incumbent in INCUMBENTS
    ]
    gaps = [
        exact_difference(
            _sum_sources_sql(*CHALLENGERS[challenger]), _sum_sources_sql(incumbent)
        )
        for challenger, incumbent in pairs
    ]
    by_source = map_from_entries(collect_list(struct("source", "gwh"))).alias(
        "by_source"
    )
    yearly = energy_totals(facts, "year", "source").groupBy("year").agg(by_source)

    year, is_ahead = col("year"), col("gap") > 0
    year_desc_window = Window.partitionBy("pair").orderBy(year.desc())
    crossovers = (
        yearly.select(year, posexplode(array(gaps)).alias("pair", "gap"))
        .withColumn("stays_ahead", bool_and(is_ahead).over(year_desc_window))
        .groupBy("pair")
        .agg(
            count_if(is_ahead).cast("int").alias("years_ahead"),
            F.min(when(is_ahead, year)).alias("first_year_ahead"),
            F.min(when(col("stays_ahead"), year)).alias("ahead_since"),
            max_by("gap", year).alias("last_gap_gwh"),
        )
    )
    pair_names = facts.sparkSession.tvf.posexplode(lit(pairs)).selectExpr(
        "pos AS pair", "col[0] AS challenger", "col[1] AS incumbent"
    )
    return (
        pair_names.join(crossovers, "pair", "left")
        .drop("pair")
        .fillna({"years_ahead": 0})
    )


def regional_expansion(facts: DataFrame) -> DataFrame:
    """Rank subsystems within each source by the energy added between the first and last year."""
    yearly = energy_totals(filter_with_subsystem(facts), "source", "subsystem", "year")
    global_window = Window.partitionBy()
    rank_window = Window.partitionBy("source").orderBy(desc("added_gwh"))
    return (
        yearly.withColumn("first_year", F.min("year").over(global_window))
        .withColumn("last_year", F.max("year").over(global_window))
        .groupBy("source", "subsystem")
        .agg(
            sum_where("year = first_year", "gwh").alias("first_gwh"),
            sum_where("year = last_year", "gwh").alias("last_gwh"),
        )
        .withColumn("added_gwh", exact_difference("last_gwh", "first_gwh"))
        .transform(add_share, "last_gwh", ["source"])
        .withColumnRenamed("share_pct", "last_share_pct")
        .withColumn("ranking", rank().over(rank_window))
    )


def trailing_year_mix(facts: DataFrame, months: int = 12) -> DataFrame:
    """Return each subsystem's mix over every rolling window of months within the data's date range.

    Each monthly total is exploded into all windows that contain it, so a source stays in the mix
    after its last month and missing months never extend a window.
    """
    month = col("month_no")
    global_window = Window.partitionBy()
    monthly = energy_totals(
        filter_with_subsystem(facts),
        "subsystem",
        "source",
        month_number("period").alias("month_no"),
    ).withColumns(
        {
            "first_end": F.min(month).over(global_window) + (months - 1),
            "last_end": F.max(month).over(global_window),
        }
    )
    return (
        monthly.withColumn("window_end", explode(sequence(month, month + (months - 1))))
        .filter("window_end BETWEEN first_end AND last_end")
        .groupBy(month_from_number("window_end").alias("period"), "subsystem", "source")
        .agg(exact_sum("gwh").alias("trailing_gwh"))
        .transform(add_share, "trailing_gwh", ["period", "subsystem"])
    )


def calendar_energy(facts: DataFrame) -> DataFrame:
    """Compare yearly energy based on actual month lengths with that of a fixed 720-hour month."""
    return (
        filter_with_period(facts)
        .groupBy("year", "source")
        .agg(
            exact_sum("gwh").alias("fixed_gwh"),
            (exact_sum("avg_mw * day(last_day(period))") * 24 / 1000).alias(
                "calendar_gwh"
            ),
        )
        .withColumn("fixed_pct", percent("fixed_gwh", "calendar_gwh"))
    )


def project_mix(
    facts: DataFrame,
    taxonomy: DataFrame,
    first_year: int = LAST_YEAR + 1,
    last_year: int = 2030,
    min_years: int = 3,
) -> DataFrame:
    """Extrapolate each known source's yearly energy per subsystem using linear regression.

    Missing years aren't treated as zero, and negative projections are clamped to zero.
    """
    known_source_facts = filter_by_taxonomy(filter_with_subsystem(facts), taxonomy)
    trends = (
        energy_totals(known_source_facts, "subsystem", "source", "year")
        .groupBy("subsystem", "source")
        .agg(
            regr_slope("gwh", "year").alias("slope_gwh"),
            avg("gwh").alias("mean_gwh"),
            avg("year").alias("mean_year"),
            count("*").alias("years"),
        )
        .filter(col("years") >= min_years)
    )
    projected = expr("greatest(mean_gwh + slope_gwh * (year - mean_year), 0D)")
    return (
        trends.withColumn("year", explode(sequence(lit(first_year), lit(last_year))))
        .select(
            "subsystem", "source", "year", "slope_gwh", projected.alias("projected_gwh")
        )
        .transform(add_share, "projected_gwh", ["subsystem", "year"])
    )
