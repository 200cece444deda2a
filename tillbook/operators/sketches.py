"""Approximate statistics from mergeable, bounded-size sketches, for tables where exact results are too expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillbook.functions.measures import line_count
from tillbook.functions.periods import GRAINS, period_start
from tillbook.operators.profiling import (
    QUARTILES,
    get_numeric_columns,
    aggregate_per_column,
)

# 2**14 HyperLogLog registers: 16 kB per sketch and a standard error of 0.8%.
HLL_BITS = 14

# A KLL sketch of this size has a normalised rank error below 0.02% with 99% confidence.
KLL_SIZE = 20_000


def approx_distinct_counts(rows: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count, without shuffling the values."""

    def estimate_distinct(column: str) -> Column:
        value_hash = F.when(F.isnotnull(column), F.xxhash64(column))
        return F.hll_sketch_estimate(F.hll_sketch_agg(value_hash, HLL_BITS))

    return aggregate_per_column(
        rows, rows.columns, non_null=F.count, approx_distinct=estimate_distinct
    )


def approx_quartiles(rows: DataFrame) -> DataFrame:
    """Estimate the quartiles of each integer or monetary column.

    The sketch stores whole units or cents rather than doubles, so each estimate is a value present in the data.
    """

    def get_scale_factor(column: str) -> Column:
        return F.lit(
            1 if isinstance(rows.schema[column].dataType, IntegralType) else 100
        )

    def build_sketch(column: str) -> Column:
        return F.kll_sketch_agg_bigint(
            (F.col(column) * get_scale_factor(column)).cast("bigint"), KLL_SIZE
        )

    def estimate_quantile(q: float) -> Column:
        scaled_value = F.when(
            F.col("n") > 0, F.kll_sketch_get_quantile_bigint("sketch", F.lit(q))
        )
        return (scaled_value.cast("decimal(20,0)") / F.col("steps_per_unit")).cast(
            "decimal(22,2)"
        )

    sketches = aggregate_per_column(
        rows,
        get_numeric_columns(rows),
        n=F.count,
        sketch=build_sketch,
        steps_per_unit=get_scale_factor,
    )
    return sketches.select(
        "column_name",
        "n",
        *[estimate_quantile(q).alias(name) for name, q in QUARTILES.items()],
    )


def build_daily_order_sketches(lines: DataFrame) -> DataFrame:
    """Return one row per day with its line count and an HLL sketch of its order ids."""
    grouped_by_day = lines.filter(F.isnotnull("date")).groupBy(
        "date", "day", "month", "year"
    )
    return grouped_by_day.agg(
        line_count(), F.hll_sketch_agg("sale_id", HLL_BITS).alias("orders")
    )


def estimate_distinct_orders(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into line counts and approximate distinct orders per day, month, year and overall."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_start(F.col("date"), grain).alias("period_start"),
        )
        for grain in GRAINS
    ]
    return (
        daily_sketches.select("n_lines", "orders", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
        )
    )
