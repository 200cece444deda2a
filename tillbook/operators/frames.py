"""DataFrame helpers that tune how Spark executes a plan without changing its result."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from tillbook.session import materialize, enable_skew_join_optimization

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024


def with_columns_evaluated_once(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Catalyst inlines a projected expression into every filter that uses it, but never a generator expression.
    """
    values = F.struct(*[value.alias(name) for name, value in columns.items()])
    return rows.select("*", F.inline(F.array(values)))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a flat DataFrame's estimated size is within the broadcast limit. Materialize it first."""
    row_bytes = F.lit(8 * (len(rows.columns) + 1))
    for field in rows.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if it is within the size limit.

    Otherwise, add a sort-merge join hint and enable the session's skew join optimization to split hot keys.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return lookup.hint("broadcast")
    enable_skew_join_optimization(lookup.sparkSession)
    return lookup.hint("merge")


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions.

    Passing it explicitly to a repartition stops adaptive query execution from coalescing partitions by byte size,
    which underestimates the work when rows compress unusually well or are about to be exploded.
    """
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame) -> DataFrame:
    """Repartition the input evenly across all cores, unless it already has more partitions than cores."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(n_cores) if rows.rdd.getNumPartitions() <= n_cores else rows


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_,
        [
            F.col(key).eqNullSafe(F.col(right_key))
            for key, right_key in right_keys.items()
        ],
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types."""
    return rows.select(*[F.col(field.name).cast(field.dataType) for field in schema])
