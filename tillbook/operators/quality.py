"""Data quality alerts for columns that should be reviewed before use."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import share
from tillbook.operators.correlations import pearson_correlations
from tillbook.operators.frames import union_all
from tillbook.operators.profiling import (
    WHOLE_ROW,
    compute_cardinalities,
    get_numeric_columns,
    aggregate_per_column,
    get_string_columns,
)


@dataclass(frozen=True)
class AlertThresholds:
    """Minimum absolute value at which each metric triggers an alert."""

    missing_share: float = 0.005
    duplicate_share: float = 0.001
    distinct_text_share: float = 0.5
    commonest_value_share: float = 0.5
    zero_share: float = 0.01
    negative_share: float = 0.001
    skewness: float = 2.0
    correlation: float = 0.7


def _build_alerts(
    stats: DataFrame, checks: dict[str, tuple[Column, float]], *key_columns: str
) -> DataFrame:
    """Return one alert per failed check per row of ``stats``. Each check is a (metric, threshold) pair."""
    check_structs = [
        F.struct(
            F.lit(alert).alias("alert"),
            value.alias("value"),
            F.lit(float(threshold)).alias("threshold"),
        )
        for alert, (value, threshold) in checks.items()
    ]
    return stats.select(*key_columns, F.inline(F.array(*check_structs))).filter(
        F.abs("value") >= F.col("threshold")
    )


def _check_cardinality(rows: DataFrame, levels: AlertThresholds) -> DataFrame:
    column_name = F.col("column_name")
    n_rows = F.col("n_rows")
    non_null = F.col("non_null")
    n_distinct = F.col("n_distinct")
    mode_share = F.when(column_name != WHOLE_ROW, share(F.col("top_count"), non_null))
    distinct_text_share = F.when(
        column_name.isin(get_string_columns(rows)) & (n_distinct > 1),
        share(n_distinct, non_null),
    )
    duplicate_share = F.when(
        column_name == WHOLE_ROW, share(n_rows - n_distinct, n_rows)
    )
    checks = {
        "constant": (mode_share, 1),
        "dominant_value": (
            F.when(n_distinct > 1, mode_share),
            levels.commonest_value_share,
        ),
        "often_missing": (share(n_rows - non_null, n_rows), levels.missing_share),
        "highly_distinct": (distinct_text_share, levels.distinct_text_share),
        "duplicate_rows": (duplicate_share, levels.duplicate_share),
    }
    return _build_alerts(compute_cardinalities(rows), checks, "column_name")


def _check_distributions(rows: DataFrame, levels: AlertThresholds) -> DataFrame:
    stats = aggregate_per_column(
        rows,
        get_numeric_columns(rows),
        skewness=F.skewness,
        zeros=lambda column: share(F.count_if(F.col(column) == 0), F.count(column)),
        negatives=lambda column: share(F.count_if(F.col(column) < 0), F.count(column)),
    )
    checks = {
        "skewed": (F.col("skewness"), levels.skewness),
        "many_zeros": (F.col("zeros"), levels.zero_share),
        "negative_values": (F.col("negatives"), levels.negative_share),
    }
    return _build_alerts(stats, checks, "column_name")


def _check_correlations(rows: DataFrame, levels: AlertThresholds) -> DataFrame:
    pairs = pearson_correlations(rows).withColumnsRenamed(
        {"column_a": "column_name", "column_b": "related_to"}
    )
    return _build_alerts(
        pairs,
        {"strongly_related": (F.col("r"), levels.correlation)},
        "column_name",
        "related_to",
    )


def profile_alerts(
    rows: DataFrame, levels: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Return one row per column and ``alert``, with the measured ``value`` and the ``threshold`` it reached."""
    alerts = [
        _check_cardinality(rows, levels).withColumn(
            "related_to", F.lit(None).cast("string")
        )
    ]
    if get_numeric_columns(rows):
        alerts.append(_check_distributions(rows, levels))
    if len(get_numeric_columns(rows)) > 1:
        alerts.append(_check_correlations(rows, levels))
    return union_all(alerts).select(
        "column_name", "alert", "related_to", "value", "threshold"
    )
