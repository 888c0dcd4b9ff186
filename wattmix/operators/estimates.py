"""Approximate aggregations using mergeable sketches and samples, to avoid buffering whole groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_get,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    flatten,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    rand,
    row_number,
    sequence,
    struct,
    transform,
    zeroifnull,
)

from wattmix.functions.arithmetic import add_share, exact_sum
from wattmix.functions.dates import month_start
from wattmix.operators.cleaning import filter_with_period
from wattmix.operators.lookups import broadcast_if_small
from wattmix.operators.readings import INSTANT, add_source
from wattmix.operators.slicing import RequestedSlices, id_bucket
from wattmix.sources.scratch import materialize

POWER_PERCENTILES = (10, 50, 90, 99)
EXCEEDED_PERCENTAGES = (1, 5, 10, 25, 50, 75, 90, 95, 99)
STRATUM_KEYS = ["year", "source"]

# The rank error of a quantile is at most 1 / accuracy of the group's row count.
_QUANTILE_ACCURACY = 1000
# HyperLogLog sketches of 2**14 registers have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# A sketch takes up to 16 KB, so a batch of slices with the same year range shares one copy.
_SLICES_PER_BATCH = 1024


def _quantiles(percentiles: list[int]) -> Column:
    return percentile_approx(
        "mw", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )


def power_quantiles(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Return approximate percentiles of hourly unit output per source and month."""
    percentile_cols = [
        col("quantiles")[index].alias(f"p{pct}_mw")
        for index, pct in enumerate(POWER_PERCENTILES)
    ]
    return (
        add_source(readings, labels)
        .groupBy("source", month_start(INSTANT).alias("period"))
        .agg(
            count("*").alias("readings"),
            _quantiles(list(POWER_PERCENTILES)).alias("quantiles"),
        )
        .select("source", "period", "readings", *percentile_cols)
    )


def load_duration_curve(loads: DataFrame) -> DataFrame:
    """Return the approximate load that each area exceeds in given percentages of its hours."""
    quantiles = _quantiles([100 - pct for pct in EXCEEDED_PERCENTAGES])
    curve = map_from_arrays(lit(list(EXCEEDED_PERCENTAGES)), quantiles)
    return (
        loads.groupBy("area_id")
        .agg(count("*").alias("hours"), curve.alias("curve"))
        .select("area_id", "hours", explode("curve").alias("exceeded_pct", "load_mw"))
        .select("area_id", "exceeded_pct", "hours", "load_mw")
    )


def _union_sketches(sketches: Column) -> Column:
    """Merge an array of HLL sketches, skipping nulls. Return null if there are no sketches."""
    return aggregate(
        sketches,
        lit(None).cast("binary"),
        lambda acc, sketch: coalesce(hll_union(acc, sketch), acc, sketch),
    )


def _batch_slices(slice_filters: DataFrame) -> DataFrame:
    """Batch slices with the same ``years`` into rows of bounded size, grouped by their sources."""
    batch_window = Window.partitionBy("years", id_bucket("slice_id")).orderBy(
        "sources", "slice_id"
    )
    return (
        slice_filters.withColumn("years", struct("year_from", "year_to"))
        .withColumn("part", ceil(row_number().over(batch_window) / _SLICES_PER_BATCH))
        .groupBy("years", id_bucket("slice_id").alias("block"), "part", "sources")
        .agg(collect_list(struct("slice_id", "month_mask")).alias("slices"))
        .groupBy("years", struct("block", "part").alias("bundle"))
        .agg(collect_list(struct("sources", "slices")).alias("choices"))
    )


def _estimate_slices(slice_filters: DataFrame, range_sketches: DataFrame) -> DataFrame:
    """Estimate active plants per slice from sketches keyed by ``years``, month and source (``filed``).

    A join and group-by per slice would sort and shuffle dozens of sketches for every slice.
    Instead, each batch joins the sketches it needs once and merges them within its row.
    """
    batches = materialize(_batch_slices(slice_filters), "bundles")
    requested_source = explode(array_distinct(flatten("choices.sources"))).alias(
        "wanted"
    )
    sketch_lookup = materialize(
        range_sketches.withColumnRenamed("years", "span"), "range-sketches"
    )
    batch_sketches = (
        batches.select("years", "bundle", requested_source)
        .join(
            broadcast_if_small(sketch_lookup), expr("wanted <=> filed AND years = span")
        )
        .groupBy("years", "bundle")
        .agg(collect_list(struct("month", "filed", "plants")).alias("cells"))
    )

    def merge_month_sketches(month: Column) -> Column:
        def is_selected(entry: Column) -> Column:
            matches_source = exists(
                "sources", lambda source: source.eqNullSafe(entry["filed"])
            )
            return (entry["month"] == month) & matches_source

        return _union_sketches(F.filter("cells", is_selected)["plants"])

    def estimate_all_slices(monthly_sketches: Column) -> Column:
        def estimate_slice(slice_spec: Column) -> Column:
            selected = F.filter(
                monthly_sketches,
                lambda _, i: bit_get(slice_spec["month_mask"], i + 1) == 1,
            )
            plant_count = hll_sketch_estimate(_union_sketches(selected))
            return struct(
                slice_spec["slice_id"].alias("slice_id"),
                plant_count.alias("active_plants"),
            )

        return transform("slices", estimate_slice)

    # Wrap in a single-element array so the monthly merges run once for all slices of these sources.
    wrapped_sketches = array(transform(sequence(lit(1), lit(12)), merge_month_sketches))
    return (
        batch_sketches.join(batches, ["years", "bundle"])
        .select("cells", inline("choices"))
        .select(inline(flatten(transform(wrapped_sketches, estimate_all_slices))))
    )


def estimate_active_plants(facts: DataFrame, requests: DataFrame) -> DataFrame:
    """Estimate the distinct count of generating plants per request; 0 for an empty slice.

    One HLL sketch is built per year, month and source. Once clamped to the years with facts,
    requests have few distinct year ranges, so years are merged once per range and each slice
    only merges months and sources.
    """
    sketches = materialize(
        filter_with_period(facts)
        .filter("avg_mw > 0")
        .groupBy("year", "month", "source")
        .agg(hll_sketch_agg("plant_id", _HLL_LG_CONFIG_K).alias("plants")),
        "sketches",
    )
    min_year, max_year = sketches.agg(
        zeroifnull(F.min("year")), zeroifnull(F.max("year"))
    ).first()
    requests = requests.withColumns(
        {
            "year_from": greatest("year_from", lit(min_year)),
            "year_to": least("year_to", lit(max_year)),
        }
    )
    slices = RequestedSlices(requests)
    range_years = (
        requests.filter("year_from <= year_to")
        .select(struct("year_from", "year_to").alias("years"))
        .distinct()
        .withColumn("year", explode(sequence("years.year_from", "years.year_to")))
    )
    # Also roll up every sketch under a null source, the join key for slices that select all sources.
    range_sketches = (
        sketches.withColumn("filed", explode(array("source", lit(None))))
        .repartition("month", "filed")
        .groupBy("year", "month", "filed")
        .agg(hll_union_agg("plants").alias("plants"))
        .join(broadcast_if_small(materialize(range_years, "year-ranges")), "year")
        .groupBy("years", "month", "filed")
        .agg(hll_union_agg("plants").alias("plants"))
    )
    estimates = _estimate_slices(slices.settings, range_sketches)
    return slices.answer(estimates, keep_empty=True).fillna({"active_plants": 0})


def sampling_rates(
    facts: DataFrame, base_rate: float = 0.05, min_rows: int = 100
) -> DataFrame:
    """Return the row count per year and source, and a rate that samples about ``min_rows`` or more."""
    rate = least(lit(1.0), greatest(lit(base_rate), min_rows / count("*")))
    strata = filter_with_period(facts).groupBy(STRATUM_KEYS)
    return strata.agg(count("*").alias("row_count"), rate.alias("sample_rate"))


def weighted_sample(facts: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Sample each fact independently at its stratum's rate and add its ``weight``.

    Random values are assigned before the join can reorder rows, so task retries are deterministic.
    """
    return (
        filter_with_period(facts)
        .withColumn("lot", rand(seed))
        .join(broadcast_if_small(rates), STRATUM_KEYS)
        .filter("lot < sample_rate")
        .select(*facts.columns, (1 / col("sample_rate")).alias("weight"))
    )


def estimate_mix(sample: DataFrame, rates: DataFrame) -> DataFrame:
    """Estimate the annual mix from a weighted sample."""
    sample_totals = sample.groupBy(STRATUM_KEYS).agg(
        count("*").alias("sampled_rows"), exact_sum("gwh").alias("gwh")
    )
    return (
        rates.join(sample_totals, STRATUM_KEYS, "left")
        .fillna({"sampled_rows": 0, "gwh": 0.0})
        .withColumn("estimated_gwh", col("gwh") / col("sample_rate"))
        .transform(add_share, "estimated_gwh", ["year"])
        .drop("gwh")
    )
