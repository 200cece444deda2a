"""Correlations between numeric columns.

Each pair of columns uses the rows in which both are non-null. A coefficient is null if there are fewer than
two such rows or either column is constant across them.
"""

from collections.abc import Callable, Sequence
from itertools import combinations, permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.ordering import with_running_totals
from tillbook.operators.profiling import get_numeric_columns, offset_from
from tillbook.session import materialize

# Maps each sum needed for a rank correlation to the exponents applied to the two ranks.
_RANK_POWERS = {"n": (0, 0), "xy": (1, 1), "xx": (2, 0), "yy": (0, 2)}


def _aggregate_per_pair(
    rows: DataFrame,
    columns: Sequence[str],
    stats_fn: Callable[[str, str], list[Column]],
) -> DataFrame:
    pair_stats = [
        F.struct(
            F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), *stats_fn(a, b)
        )
        for a, b in combinations(columns, 2)
    ]
    return rows.select(F.array(*pair_stats).alias("figures")).select(
        F.inline("figures")
    )


def _compute_correlation(
    covariance: Column, variance_a: Column, variance_b: Column
) -> Column:
    ratio = F.try_divide(covariance, F.sqrt(variance_a * variance_b))
    return F.when(F.abs(ratio) > 1, F.signum(ratio)).otherwise(ratio)


def pearson_correlations(rows: DataFrame) -> DataFrame:
    """Compute Pearson's ``r`` for each pair of numeric columns."""
    columns = get_numeric_columns(rows)
    ordered_pairs = list(permutations(columns, 2))
    minimums = rows.agg(
        *[F.min(F.when(F.isnotnull(b), F.col(a))) for a, b in ordered_pairs]
    ).first()
    shifted = rows.select(
        *[
            F.when(F.isnotnull(b), offset_from(a, F.lit(origin))).alias(f"{a}_with_{b}")
            for (a, b), origin in zip(ordered_pairs, minimums)
        ]
    )

    def build_stats(a: str, b: str) -> list[Column]:
        x, y = f"{a}_with_{b}", f"{b}_with_{a}"
        return [
            F.count(x).alias("n"),
            _compute_correlation(F.covar_pop(x, y), F.var_pop(x), F.var_pop(y)).alias(
                "r"
            ),
        ]

    return _aggregate_per_pair(shifted, columns, build_stats)


def _compute_centred_ranks(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per distinct value of each column, with a ``ranks`` struct and the other columns null.

    For each paired column, ``ranks`` holds twice the value's offset from the mean rank, over the rows where both
    columns are non-null. Ties get their average rank, which is derived from the running count alone.
    """
    count_cols = {other_col: f"n_with_{other_col}" for other_col in columns}
    counts = (
        rows.groupingSets([[column] for column in columns], *columns)
        .agg(
            F.grouping_id().alias("_column"),
            *[F.count(other_col).alias(n) for other_col, n in count_cols.items()],
        )
        .dropna(how="all", subset=list(columns))
    )
    running_counts = with_running_totals(
        counts, list(count_cols.values()), order=columns, by=["_column"]
    )
    ranks = [
        (2 * F.col(f"running_{n}") - F.col(n) - F.col(f"overall_{n}"))
        .cast("double")
        .alias(other_col)
        for other_col, n in count_cols.items()
    ]
    return running_counts.select(*columns, F.struct(*ranks).alias("ranks"))


def spearman_correlations(rows: DataFrame) -> DataFrame:
    """Compute Spearman's ``rho`` for each pair of numeric columns, ranking distinct values rather than rows.

    Columns are aggregated out one at a time: a column's ranks are multiplied into the partial sums of its pairs,
    and the result is grouped by the remaining columns. This avoids join skew on values that most rows share,
    such as a quantity of one.
    """
    columns = get_numeric_columns(rows)
    ranks = materialize(_compute_centred_ranks(rows, columns))

    def get_rank_factor(column: str, a: str, b: str, powers: tuple[int, int]) -> Column:
        """Return the factor that ``column`` contributes to a pair's sum. Nulls propagate and exclude the row."""
        if column == a:
            return F.pow(F.col("ranks")[b], powers[0])
        return F.pow(F.col("ranks")[a], powers[1]) if column == b else F.lit(1)

    partial = rows.groupBy(*columns).agg(F.count("*").alias("_copies"))
    for index, column in enumerate(columns):
        sums = []
        for (a, b), (name, powers) in product(
            combinations(columns, 2), _RANK_POWERS.items()
        ):
            acc = F.col("_copies" if index == 0 else f"{name}_{a}_{b}")
            sums.append(
                F.sum(acc * get_rank_factor(column, a, b, powers)).alias(
                    f"{name}_{a}_{b}"
                )
            )
        partial = (
            partial.join(ranks.select(column, "ranks"), column, "left")
            .groupBy(columns[index + 1 :])
            .agg(*sums)
        )

    def build_stats(a: str, b: str) -> list[Column]:
        n, *moments = [F.col(f"{name}_{a}_{b}") for name in _RANK_POWERS]
        return [
            F.zeroifnull(n).cast("bigint").alias("n"),
            _compute_correlation(*moments).alias("rho"),
        ]

    return _aggregate_per_pair(partial, columns, build_stats)
