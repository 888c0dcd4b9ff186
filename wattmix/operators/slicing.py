"""Dashboard filters on a year range, a set of months and a set of sources.

An empty or missing list matches everything. Months arrive as strings; null or unparseable entries
match nothing, and duplicates have no effect.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, shiftright

from wattmix.functions.dates import in_year_range
from wattmix.operators.lookups import broadcast_if_small
from wattmix.sources.scratch import materialize
from wattmix.sources.tables import SCHEMAS

_ALL_MONTHS_MASK = sum(1 << month for month in range(1, 13))

# Requests are deduplicated only within a bucket of 2**18 ids. Ids are unique, so this limits skew
# on every grouping and join key below, even if most requests use the same filter.
_ID_BUCKET_BITS = 18

# Encodes the month list as a bitmask, with bit m set for month m.
_MONTH_MASK_EXPR = f"""
    if(month_list IS NULL OR size(month_list) = 0, {_ALL_MONTHS_MASK},
       aggregate(try_cast(month_list AS ARRAY<INT>), 0,
                 (mask, m) -> if(m >= 1 AND m <= 12, mask | shiftleft(1, m), mask)))"""
# Deduplicates and sorts the source list; a single null is the wildcard for all sources.
_SOURCES_EXPR = """
    if(source_list IS NULL OR size(source_list) = 0, array(NULL),
       sort_array(array_distinct(array_compact(source_list))))"""


def id_bucket(id_col: str) -> Column:
    """Return the bucket number of a request id or slice id."""
    return shiftright(id_col, _ID_BUCKET_BITS)


@dataclass(frozen=True)
class Slice:
    """A single filter, applied with predicate pushdown. Omit the year range to match all years."""

    year_from: int | None = None
    year_to: int | None = None
    months: Sequence[str | int | None] | None = None
    sources: Sequence[str | None] | None = None

    def __post_init__(self) -> None:
        if (self.year_from is None) != (self.year_to is None):
            raise ValueError("Give both ends of the range of years, or neither")

    def apply(self, facts: DataFrame) -> DataFrame:
        """Return the rows that match the filter."""
        if self.year_from is not None:
            facts = facts.filter(col("year").between(self.year_from, self.year_to))
        if self.months:
            months = [lit(month).try_cast("int") for month in self.months]
            facts = facts.filter(col("month").isin(months))
        if self.sources:
            facts = facts.filter(col("source").isin(list(self.sources)))
        return facts

    def apply_by_period(self, facts: DataFrame) -> DataFrame:
        """Like ``apply``, for when ``year`` is derived from ``period`` and can't prune the scan."""
        if self.year_from is not None:
            facts = facts.filter(in_year_range("period", self.year_from, self.year_to))
        return self.apply(facts)

    def as_request(self, spark: SparkSession) -> DataFrame:
        """Convert the slice to a single-row DataFrame of requests. The year range must be set."""
        months = [str(month) for month in self.months or []]
        request = (0, self.year_from, self.year_to, months, list(self.sources or []))
        return spark.createDataFrame([request], SCHEMAS["slice_requests"])


class RequestedSlices:
    """A table of filter requests, deduplicated to its distinct filters.

    Equivalent requests are evaluated once, using the lowest of their ids as ``slice_id``.
    """

    def __init__(self, requests: DataFrame):
        normalized = requests.selectExpr(
            "request_id",
            "year_from",
            "year_to",
            f"{_MONTH_MASK_EXPR} AS month_mask",
            f"{_SOURCES_EXPR} AS sources",
        )
        filter_window = Window.partitionBy(
            *normalized.columns[1:], id_bucket("request_id")
        )
        with_slice_id = normalized.withColumn(
            "slice_id", F.min("request_id").over(filter_window)
        )
        self.members = with_slice_id.select("request_id", "slice_id")
        self.settings = with_slice_id.filter("request_id = slice_id").drop("request_id")

    def select(
        self,
        cells: DataFrame,
        year_condition: str = "year BETWEEN year_from AND year_to",
    ) -> DataFrame:
        """Join each distinct filter to the pre-aggregated cells that match it.

        Cells need ``month``, ``source`` and, unless ``year_condition`` matches years another way,
        ``year``. This is an equi-join on source: every cell is duplicated under a null join key,
        the wildcard for filters that match all sources. Shuffling on such a low-cardinality key
        would leave most tasks idle, so the cells are materialized and broadcast if small enough.
        """
        cells = broadcast_if_small(materialize(cells, "cells"))
        filters = self.settings.withColumn("wanted", explode("sources")).drop("sources")
        keyed_cells = cells.withColumn("filed", explode(array("source", lit(None))))
        month_condition = (
            "bit_get(month_mask, if(month BETWEEN 1 AND 12, month, 0)) = 1"
        )
        matches = filters.join(
            keyed_cells,
            expr(f"wanted <=> filed AND {year_condition} AND {month_condition}"),
        )
        return matches.drop("wanted", "filed", "month_mask")

    def answer(self, results: DataFrame, keep_empty: bool = False) -> DataFrame:
        """Join each slice's results back to the original requests."""
        join_type = "left" if keep_empty else "inner"
        return self.members.join(results, "slice_id", join_type).drop("slice_id")
