"""Helpers for unions, repartitioning, deduplication, per-group selection and joining aggregates."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, row_number, struct

from revtrail.functions.columns import column, columns


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_if_few_splits(df: DataFrame) -> DataFrame:
    """Repartition a table scan across all cores if it has too few input splits. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def is_single_split(df: DataFrame) -> bool:
    """Check whether a table scan is small enough for Spark to read in one task. Does not trigger a job."""
    return df.rdd.getNumPartitions() <= 1


def deduplicate_skewed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys`` after a join that is skewed on one of them.

    Deduplicating on the key columns directly would reuse the join's partitioning and prevent skew join splitting.
    """
    return (
        df.withColumn("_key", struct(columns(keys)))
        .dropDuplicates(["_key"])
        .drop("_key")
    )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value in each group.

    Uses map-side partial aggregation, so a hot key shuffles only one row per task.
    """
    values = struct(columns(name for name in df.columns if name not in keys))
    latest = df.groupBy(columns(keys)).agg(
        max_by(values, struct(columns(order_by))).alias("_latest")
    )
    return latest.select(*columns(keys), "_latest.*").select(columns(df.columns))


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order_by``, with their one-based rank in ``rank_col``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default), Spark also applies the limit
    on the map side, so a hot key shuffles only ``n`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(columns(keys)).orderBy(*order_by))
    return df.withColumn(rank_col, rank).where(column(rank_col) <= n)


def join_group_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a one-row-per-group aggregate to the rows of each group, using null-safe key equality.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. A plain equi-join
    on the grouping keys would reuse the aggregate's partitioning; the null-safe condition forces a new shuffle.
    """
    aliases = {key: f"_summary_key_{index}" for index, key in enumerate(keys)}
    join_condition = [
        column(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(agg_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )
