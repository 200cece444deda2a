"""Exact column statistics for any table. Values are pre-aggregated into counts before further processing."""

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tillbook.functions.measures import share
from tillbook.operators.frames import broadcast_if_small, union_all
from tillbook.operators.ordering import compute_exact_quantiles

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# The sketch's relative rank error is at most 1 / _SKETCH_ACCURACY, well below the bracket width.
_SKETCH_ACCURACY = 10_000
_BRACKET_WIDTH = 0.001

# Placeholder column name for statistics that describe entire rows.
WHOLE_ROW = "*"


def get_numeric_columns(rows: DataFrame) -> list[str]:
    return [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]


def get_string_columns(rows: DataFrame) -> list[str]:
    return [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]


def aggregate_per_column(
    rows: DataFrame, columns: Sequence[str], **measures: Callable[[str], Column]
) -> DataFrame:
    """Compute the named aggregates in a single pass, returning one row per column."""
    column_stats = [
        F.struct(
            F.lit(column).alias("column_name"),
            *[agg_fn(column).alias(name) for name, agg_fn in measures.items()],
        )
        for column in columns
    ]
    return rows.agg(F.array(*column_stats).alias("figures")).select(F.inline("figures"))


def offset_from(column: str, origin: Column) -> Column:
    """Return ``column - origin`` as a double. Subtracting before the cast keeps adjacent 64-bit values distinct."""
    value = F.col(column)
    baseline = F.zeroifnull(origin)
    return F.coalesce(
        F.try_subtract(value, baseline).cast("double"), value.cast("double") - baseline
    )


def _fill_missing_column_stats(columns: Sequence[str], stats: DataFrame) -> DataFrame:
    """Add a row of nulls for each column that had no values to describe."""
    column_names = stats.sparkSession.tvf.explode(F.lit(list(columns))).toDF(
        "column_name"
    )
    return column_names.join(stats, "column_name", "left")


def table_shape(rows: DataFrame) -> DataFrame:
    return rows.agg(
        F.count("*").alias("n_rows"), F.lit(len(rows.columns)).alias("n_columns")
    )


def get_column_info(rows: DataFrame) -> DataFrame:
    types = dict(rows.dtypes)
    return aggregate_per_column(
        rows,
        rows.columns,
        data_type=lambda column: F.lit(types[column]),
        non_null=F.count,
    )


def null_counts(rows: DataFrame) -> DataFrame:
    return aggregate_per_column(
        rows, rows.columns, n_null=lambda column: F.count_if(F.isnull(column))
    )


def _count_string_values(rows: DataFrame) -> DataFrame:
    unpivoted = rows.unpivot(
        [], get_string_columns(rows), "column_name", "value"
    ).filter(F.col("value") != "")
    return unpivoted.groupBy("column_name", "value").agg(F.count("*").alias("n"))


def describe_text(rows: DataFrame) -> DataFrame:
    """Return each string column's count, distinct count, mode (smallest value on a tie) and mode frequency."""
    mode = F.min(F.struct(-F.col("n"), "value"))["value"]
    stats = (
        _count_string_values(rows)
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("n_unique"),
            mode.alias("top"),
            F.max("n").alias("freq"),
        )
    )
    return _fill_missing_column_stats(get_string_columns(rows), stats).fillna(
        0, ["n", "n_unique"]
    )


def top_values(rows: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent values per string column. Spark applies the limit before the last shuffle."""
    position = F.row_number().over(
        Window.partitionBy("column_name").orderBy(F.desc("n"), "value")
    )
    ranked = _count_string_values(rows).select(
        "column_name", position.alias("position"), "value", "n"
    )
    return ranked.filter(F.col("position") <= n)


def _snap_to_brackets(value: Column, brackets: Sequence[float]) -> Column:
    """Snap values outside the ascending brackets (low, high, low, high, ...) to a bracket boundary.

    The mapping is monotonic, so any quantile that lies inside a bracket is preserved exactly.
    """
    result = F.when(value.isNotNull(), brackets[-1])
    for low, high in reversed(list(zip(brackets[::2], brackets[1::2]))):
        result = F.when(value <= high, F.greatest(value, F.lit(low))).otherwise(result)
    return result


def describe_numeric(rows: DataFrame) -> DataFrame:
    """Return each numeric column's count, mean, sample standard deviation, min, max and exact quartiles.

    A first pass brackets each quartile using a sketch with a guaranteed error bound. Only the values inside
    the brackets (under 1%) then need to be kept distinct, shuffled and sorted.
    """
    columns = get_numeric_columns(rows)
    bracket_quantiles = [
        q + sign * _BRACKET_WIDTH for q in QUARTILES.values() for sign in (-1, 1)
    ]
    first_pass = aggregate_per_column(
        rows,
        columns,
        n=F.count,
        brackets=lambda column: F.percentile_approx(
            F.col(column).cast("double"), bracket_quantiles, _SKETCH_ACCURACY
        ),
    )

    def build_value_struct(column: str, n: int, brackets: list[float] | None) -> Column:
        exact = F.col(column).cast("double")
        # Centre on the approximate median to avoid catastrophic cancellation in the variance.
        approx_median = F.lit(
            brackets[len(bracket_quantiles) // 2] if n else 0
        ).try_cast(rows.schema[column].dataType)
        return F.struct(
            F.lit(column).alias("column_name"),
            (
                exact if n < _SKETCH_ACCURACY else _snap_to_brackets(exact, brackets)
            ).alias("value"),
            exact.alias("exact"),
            offset_from(column, approx_median).alias("offset"),
        )

    value_counts = (
        rows.select(
            F.inline(
                F.array(
                    *[build_value_struct(*summary) for summary in first_pass.collect()]
                )
            )
        )
        .filter(F.isnotnull("value"))
        .groupBy("column_name", "value")
        .agg(
            F.count("*").alias("n"),
            F.sum("exact").alias("total"),
            F.sum("offset").alias("offsets"),
            F.sum(F.pow("offset", 2)).alias("squares"),
            F.min("exact").alias("min"),
            F.max("exact").alias("max"),
        )
    )
    n = F.sum("n")
    variance = F.try_divide(
        F.greatest(F.sum("squares") - F.pow(F.sum("offsets"), 2) / n, F.lit(0)), n - 1
    )
    moments = [
        n.alias("n"),
        (F.sum("total") / n).alias("mean"),
        F.sqrt(variance).alias("std"),
    ]
    min_max = [F.min("min").alias("min"), F.max("max").alias("max")]
    stats = compute_exact_quantiles(
        value_counts, ["column_name"], QUARTILES, also=moments + min_max
    )
    return (
        _fill_missing_column_stats(columns, stats)
        .fillna(0, ["n"])
        .select("column_name", "n", "mean", "std", "min", *QUARTILES, "max")
    )


def compute_histograms(rows: DataFrame, bins: int = 10) -> DataFrame:
    """Compute an equal-width histogram per numeric column. Upper bounds are exclusive, except in the last bin."""
    ranges = rows.agg(
        *[
            F.array(F.min(name), F.max(name)).alias(name)
            for name in get_numeric_columns(rows)
        ]
    )
    bin_structs = []
    for column, (min_value, max_value) in ranges.first().asDict().items():
        if min_value is None:
            continue
        n_bins = bins if max_value > min_value else 1
        low, high = Decimal(str(min_value)), Decimal(str(max_value))
        edges = [low + (high - low) * step / n_bins for step in range(n_bins + 1)]
        counts_at_or_above = [
            F.count_if(F.col(column) >= edge) for edge in edges[:-1]
        ] + [F.lit(0)]
        for index in range(n_bins):
            bounds = [
                F.lit(edge).cast("decimal(24,3)") for edge in edges[index : index + 2]
            ]
            n = counts_at_or_above[index] - counts_at_or_above[index + 1]
            bin_structs.append(F.struct(F.lit(column), F.lit(index + 1), *bounds, n))
    bin_schema = "column_name: string, bin: int, lower_bound: decimal(24,3), upper_bound: decimal(24,3), n: bigint"
    return rows.agg(
        F.array(*bin_structs).cast(f"array<struct<{bin_schema}>>").alias("bins")
    ).select(F.inline("bins"))


def _compute_column_cardinality(rows: DataFrame, column: str) -> DataFrame:
    value_counts = rows.groupBy(F.col(column).alias("value")).agg(
        F.count("*").alias("n")
    )
    non_null_count = F.when(F.isnotnull("value"), F.col("n"))
    return value_counts.agg(
        F.lit(column).alias("column_name"),
        F.sum("n").alias("n_rows"),
        F.sum(non_null_count).alias("non_null"),
        F.count(non_null_count).alias("n_distinct"),
        F.max(non_null_count).alias("top_count"),
    )


def _find_duplicate_candidates(rows: DataFrame) -> DataFrame:
    """Return rows whose hash occurs more than once. All other rows are guaranteed to be unique."""
    # Equal maps, and strings that are equal under a collation, may hash differently.
    hash_columns = [
        name
        for name, data_type in rows.dtypes
        if "map<" not in data_type and "collate" not in data_type
    ]
    row_hash = F.xxhash64(F.lit(0), *hash_columns)
    hash_counts = rows.groupBy(row_hash.alias("_hash")).agg(F.count("*").alias("n"))
    duplicate_hashes = broadcast_if_small(
        hash_counts.filter(F.col("n") > 1).select("_hash")
    )
    return rows.join(
        duplicate_hashes, row_hash == duplicate_hashes["_hash"], "left_semi"
    )


def _compute_row_cardinality(rows: DataFrame) -> DataFrame:
    """Compute row cardinality, comparing duplicate candidates in full so hash collisions cannot affect the counts."""
    renamed = rows.toDF(*[f"cell_{index}" for index in range(len(rows.columns))])
    candidate_counts = (
        _find_duplicate_candidates(renamed)
        .groupBy(*renamed.columns)
        .agg(F.count("*").alias("n"))
        .select("n")
    )
    n_rows = F.sum("n_rows")
    return union_all([table_shape(rows), candidate_counts]).agg(
        F.lit(WHOLE_ROW).alias("column_name"),
        n_rows.alias("n_rows"),
        n_rows.alias("non_null"),
        (n_rows - F.zeroifnull(F.sum(F.col("n") - 1))).alias("n_distinct"),
        F.greatest(F.max("n"), F.least(n_rows, F.lit(1))).alias("top_count"),
    )


def compute_cardinalities(rows: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``non_null``, ``n_distinct`` and ``top_count`` for each column and for entire rows.

    Each column is scanned and aggregated separately, so a task holds only one column's values. Entire rows are
    grouped only if they are duplicate candidates.
    """
    return union_all(
        [
            *[_compute_column_cardinality(rows, name) for name in rows.columns],
            _compute_row_cardinality(rows),
        ]
    ).fillna(0)


def profile_table(rows: DataFrame) -> DataFrame:
    """Return each column's share of null and distinct values, and the table's share of duplicate rows."""
    n_rows = F.col("n_rows")
    non_null = F.col("non_null")
    n_distinct = F.col("n_distinct")
    table_metrics = F.create_map(
        F.lit("duplicate_share"), share(n_rows - n_distinct, n_rows)
    )
    column_metrics = F.create_map(
        F.lit("missing_share"),
        share(n_rows - non_null, n_rows),
        F.lit("distinct_share"),
        share(n_distinct, non_null),
    )
    metrics = F.when(F.col("column_name") == WHOLE_ROW, table_metrics).otherwise(
        column_metrics
    )
    return compute_cardinalities(rows).select(
        "column_name", F.explode(metrics).alias("metric", "value")
    )
