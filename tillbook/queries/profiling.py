"""Data profiling queries for the raw order lines and the sales history."""

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import correlations, profiling, quality, sketches
from tillbook.operators.cleaning import empty_to_null
from tillbook.operators.frames import union_all
from tillbook.queries.extracts import ORDER_CELLS_SQL
from tillbook.schemas import ORDER_COLUMNS, SALE_COLUMNS, SALES
from tillbook.sources.tables import read_table

_NUMERIC_COLUMNS = ("sale_id", "quantity_sold", "each_price", "sales")
_PROFILED_TABLES = {
    "raw_orders": (f"({ORDER_CELLS_SQL})", ORDER_COLUMNS),
    "sale_history": ("sale_history", SALE_COLUMNS),
}


def _read_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return empty_to_null(
        read_table(spark, data_dir, "raw_orders").select(*ORDER_COLUMNS)
    )


def _read_sale_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sale_history")


def _profile_both_tables(
    spark: SparkSession, data_dir: str, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    tables = {
        "raw_orders": _read_raw_orders(spark, data_dir),
        "sale_history": _read_sale_history(spark, data_dir),
    }
    return union_all(
        [
            profile_fn(df).select(F.lit(name).alias("table_name"), "*")
            for name, df in tables.items()
        ]
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the raw and prepared tables."""
    return _profile_both_tables(spark, data_dir, profiling.table_shape)


TABLE_SHAPES_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS n_rows, 6 AS n_columns FROM {table}"
    for table in _PROFILED_TABLES
)


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-null count of each sales column."""
    return profiling.get_column_info(_read_sale_history(spark, data_dir))


COLUMN_INFO_SQL = " UNION ALL ".join(f"""
    SELECT '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type,
           count({field.name}) AS non_null
    FROM sale_history
    """ for field in SALES)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the raw and prepared tables."""
    return _profile_both_tables(spark, data_dir, profiling.null_counts)


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) - count({column}) AS n_null FROM {relation}"
    for table, (relation, columns) in _PROFILED_TABLES.items()
    for column in columns
)


def describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, distinct count and most frequent value of each raw column."""
    return profiling.describe_text(_read_raw_orders(spark, data_dir))


TEXT_SUMMARY_SQL = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, coalesce(sum(copies), 0)::BIGINT AS n, count(*) AS n_unique,
           first(value ORDER BY copies DESC, value) AS top, max(copies) AS freq
    FROM (SELECT {column} AS value, count(*) AS copies FROM raw_orders WHERE value <> '' GROUP BY value)
    """ for column in ORDER_COLUMNS)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each numeric sales column."""
    return profiling.describe_numeric(_read_sale_history(spark, data_dir))


NUMERIC_SUMMARY_SQL = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(above_lowest) AS std,
           min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
           quantile_cont(x, 0.75) AS p75, max(x) AS max
    FROM (
        SELECT {column}::DOUBLE AS x, {column}::DECIMAL(24, 2) - min({column}) OVER () AS above_lowest
        FROM sale_history
    )
    """ for column in _NUMERIC_COLUMNS)


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null, distinct and duplicate ratios of the raw and prepared tables."""
    return _profile_both_tables(spark, data_dir, profiling.profile_table)


TABLE_PROFILE_SQL = " UNION ALL ".join(
    [
        f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name,
               unnest(['missing_share', 'distinct_share']) AS metric,
               unnest([(count(*) - count({column})) / nullif(count(*), 0),
                       count(DISTINCT {column}) / nullif(count({column}), 0)]) AS value
        FROM {relation}
        """
        for table, (relation, columns) in _PROFILED_TABLES.items()
        for column in columns
    ]
    + [f"""
        SELECT '{table}', '*', 'duplicate_share', sum(copies - 1) / sum(copies)
        FROM (SELECT *, count(*) AS copies FROM {relation} GROUP BY ALL)
        """ for table, (relation, _) in _PROFILED_TABLES.items()]
)


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each string column in the raw and prepared tables."""
    return _profile_both_tables(spark, data_dir, profiling.top_values)


TOP_VALUES_SQL = f"""
WITH cells AS (
    SELECT 'raw_orders' AS table_name, *
    FROM (UNPIVOT ({ORDER_CELLS_SQL}) ON COLUMNS(*) INTO NAME column_name VALUE value)
    UNION ALL
    SELECT 'sale_history', 'product', product FROM sale_history WHERE product <> ''
)
SELECT table_name, column_name,
       (row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, value))::INT AS position,
       value, count(*) AS n
FROM cells
GROUP BY table_name, column_name, value
QUALIFY position <= 10
"""


def profile_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin equal-width histogram of each numeric sales column."""
    return profiling.compute_histograms(_read_sale_history(spark, data_dir))


HISTOGRAMS_SQL = f"""
WITH cells AS (
    UNPIVOT (SELECT COLUMNS({list(_NUMERIC_COLUMNS)})::DECIMAL(24, 2) FROM sale_history)
    ON COLUMNS(*) INTO NAME column_name VALUE value
), bins AS (
    SELECT column_name, highest, bin::INT AS bin,
           (lowest + (highest - lowest) * 0.1 * (bin::INT - 1))::DECIMAL(24, 3) AS lower_bound,
           (lowest + (highest - lowest) * 0.1 * bin::INT)::DECIMAL(24, 3) AS upper_bound
    FROM (
        SELECT column_name, min(value) AS lowest, max(value) AS highest, unnest(range(1, 11)) AS bin
        FROM cells
        GROUP BY column_name
    )
    WHERE bin = 1 OR highest > lowest
)
SELECT column_name, bin, lower_bound, upper_bound,
       count(*) FILTER (value >= lower_bound AND (value < upper_bound OR upper_bound = highest)) AS n
FROM bins JOIN cells USING (column_name)
GROUP BY ALL
"""


def profile_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each pair of numeric sales columns."""
    return correlations.pearson_correlations(_read_sale_history(spark, data_dir))


PEARSON_SQL = " UNION ALL ".join(f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n, nullif(corr(x, y), 'NaN') AS r
    FROM (
        SELECT {a}::DECIMAL(24, 2) - min({a}) OVER () AS x, {b}::DECIMAL(24, 2) - min({b}) OVER () AS y
        FROM sale_history
        WHERE {a} IS NOT NULL AND {b} IS NOT NULL
    )
    """ for a, b in combinations(_NUMERIC_COLUMNS, 2))


def profile_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation of each pair of numeric sales columns."""
    return correlations.spearman_correlations(_read_sale_history(spark, data_dir))


SPEARMAN_SQL = " UNION ALL ".join(f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n, nullif(corr(x, y), 'NaN') AS rho
    FROM (
        SELECT rank() OVER (ORDER BY {a}) + (count(*) OVER (PARTITION BY {a}) - 1) / 2 AS x,
               rank() OVER (ORDER BY {b}) + (count(*) OVER (PARTITION BY {b}) - 1) / 2 AS y
        FROM sale_history
        WHERE {a} IS NOT NULL AND {b} IS NOT NULL
    )
    """ for a, b in combinations(_NUMERIC_COLUMNS, 2))


def profile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns that are constant, skewed, frequently null, high-cardinality or strongly correlated."""
    return _profile_both_tables(spark, data_dir, quality.profile_alerts)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of each column in the raw and prepared tables."""
    return _profile_both_tables(spark, data_dir, sketches.approx_distinct_counts)


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate quartiles of each numeric sales column."""
    return sketches.approx_quartiles(_read_sale_history(spark, data_dir))
