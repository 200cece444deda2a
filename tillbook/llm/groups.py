"""Add group-level aggregates to each row, using salting to handle skewed keys."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.frames import get_shuffle_partitions

# (aggregate function, input column). The function must be able to merge its own partial results, like min or sum.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, AggregateSpec],
    salt_cols: Sequence[str],
) -> DataFrame:
    """Add ``group_size`` and the named aggregates to each row, grouping by the non-null ``keys``.

    A window or a plain join would send an entire group to one task. Instead, rows are salted by ``salt_cols``
    and pre-aggregated, so the final merge sees only one row per group and salt. ``df`` is read twice.
    """
    aggregates = {"group_size": (F.sum, F.lit(1)), **aggregates}
    salted = df.withColumn(
        "_salt", F.pmod(F.hash(*salt_cols), F.lit(get_shuffle_partitions(df)))
    )
    partial_aggs = [
        agg_fn(column).alias(name) for name, (agg_fn, column) in aggregates.items()
    ]
    per_salt = salted.groupBy(*keys, "_salt").agg(*partial_aggs)
    window = Window.partitionBy(*keys)
    merged = per_salt.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregates.items()}
    )
    return salted.join(merged, [*keys, "_salt"]).drop("_salt")
