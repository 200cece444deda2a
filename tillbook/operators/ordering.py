"""Row numbers, running totals and exact quantiles that never put a whole table or group in one task.

A window needs all rows of its partition in one task. These operators instead range-partition the data into
blocks of similar size, compute within each block, and add offsets from the preceding blocks. Block boundaries
come from sampling, so the blocks are materialized before they are read twice.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.frames import join_null_safe, get_shuffle_partitions
from tillbook.session import materialize

# Sales lines have no unique key, so every column is used as a tie-breaker.
TIME_ORDER = ("sale_date", "sale_id", "product", "quantity_sold", "each_price", "sales")


def ascending(columns: Sequence[str]) -> list[Column]:
    return [F.asc_nulls_last(column) for column in columns]


def sort_with_salt(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Sort globally, salting with the source partition ID so that duplicate sort keys do not cause skew."""
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(get_shuffle_partitions(df), *order, "_origin")
        .sortWithinPartitions(*order)
        .drop("_origin")
    )


def with_row_number(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add ``position``, a consecutive 1-based row number in the given order."""
    blocks = materialize(
        sort_with_salt(df, order).withColumns(
            {
                "_block": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    # The unpartitioned window sees only one row per block, regardless of data size.
    offsets = (
        blocks.groupBy("_block")
        .agg(F.count("*").alias("size"), F.max("_serial").alias("last_serial"))
        .select(
            "_block",
            (F.sum("size").over(Window.orderBy("_block")) - F.col("last_serial")).alias(
                "_shift"
            ),
        )
    )
    position = (F.col("_serial") + F.col("_shift")).alias("position")
    return blocks.join(F.broadcast(offsets), "_block").select(*df.columns, position)


def _compute_block_offsets(
    blocks: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """For each block of a multi-block group, compute the group's sums over preceding blocks and all other blocks.

    Only a block's first and last group can span other blocks, so there are at most two rows per block.
    """
    window = Window.partitionBy(*by)
    offsets = []
    for column in columns:
        offsets.append(
            (F.sum(column).over(window.orderBy("_block")) - F.col(column)).alias(
                f"_before_{column}"
            )
        )
        offsets.append(
            (F.sum(column).over(window) - F.col(column)).alias(f"_elsewhere_{column}")
        )
    return (
        blocks.groupBy("_block", *by)
        .agg(*[F.sum(column).alias(column) for column in columns])
        .select("_block", *by, *offsets, F.count("*").over(window).alias("_pieces"))
        .filter(F.col("_pieces") > 1)
    )


def with_running_totals(
    df: DataFrame,
    columns: Sequence[str],
    order: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<column>``, the cumulative sum, and ``overall_<column>``, the group total.

    ``order`` must be unique within each group, and the summed columns must not contain nulls.
    """
    blocks = materialize(
        df.repartitionByRange(*by, *order).withColumn("_block", F.spark_partition_id())
    )
    # Use one task per block. The window's hash partitioning would assign several blocks to some tasks.
    partitioned = blocks.repartitionById(get_shuffle_partitions(df), "_block")

    block_window = Window.partitionBy("_block", *by).orderBy(*order)
    running = block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    overall = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = []
    for column in columns:
        totals.append(
            (F.sum(column).over(running) + F.zeroifnull(f"_before_{column}")).alias(
                f"running_{column}"
            )
        )
        totals.append(
            (F.sum(column).over(overall) + F.zeroifnull(f"_elsewhere_{column}")).alias(
                f"overall_{column}"
            )
        )
    offsets = F.broadcast(_compute_block_offsets(blocks, columns, by))
    return join_null_safe(partitioned, offsets, ["_block", *by], "left").select(
        *df.columns, *totals
    )


def compute_exact_quantiles(
    counts: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, float],
    interpolate: bool = True,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute the named quantiles per group from distinct ``value`` rows and their counts ``n``.

    Quantile q is at zero-based position q * (size - 1). Between two values it is interpolated linearly, or is
    the lower value if ``interpolate`` is false. ``also`` lists extra aggregates to compute in the same pass.
    """
    ranked = with_running_totals(counts, ["n"], order=["value"], by=by)

    def get_value_at(index: Column) -> Column:
        contains_index = (F.col("running_n") - F.col("n") <= index) & (
            index < F.col("running_n")
        )
        return F.max(F.when(contains_index, F.col("value")))

    def compute_quantile(q: float) -> Column:
        position = (F.col("overall_n") - 1) * F.lit(Decimal(str(q)))
        lower = get_value_at(F.floor(position))
        if not interpolate:
            return lower
        fraction = F.max(position - F.floor(position)).cast("double")
        return (
            lower.cast("double")
            + (get_value_at(F.ceil(position)) - lower).cast("double") * fraction
        )

    return ranked.groupBy(*by).agg(
        *[compute_quantile(q).alias(name) for name, q in quantiles.items()], *also
    )


def sort_by_time(sales: DataFrame) -> DataFrame:
    """Add each sales line's ``position`` in chronological order, with undated lines last."""
    return with_row_number(sales, ascending(TIME_ORDER)).select(
        "position", *sales.columns
    )


def get_first_rows(
    df: DataFrame, order: Sequence[str] = TIME_ORDER, n: int = 5
) -> DataFrame:
    return df.orderBy(*ascending(order)).limit(n)


def get_last_rows(
    df: DataFrame, order: Sequence[str] = TIME_ORDER, n: int = 5
) -> DataFrame:
    return get_first_rows(
        df.orderBy(*[F.desc_nulls_first(column) for column in order]).limit(n), order, n
    )


def preview_rows(
    df: DataFrame, order: Sequence[str] = TIME_ORDER, n: int = 5
) -> DataFrame:
    """Return the first and last ``n`` rows, numbered within each ``side``."""
    head = get_first_rows(df, order, n).withColumn("side", F.lit("first"))
    tail = get_last_rows(df, order, n).withColumn("side", F.lit("last"))
    position = F.row_number().over(
        Window.partitionBy("side").orderBy(*ascending(order))
    )
    return head.unionByName(tail).select(
        "side", position.alias("position"), *df.columns
    )
