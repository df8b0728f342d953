"""Approximate statistics from mergeable sketches, which shuffle a few kilobytes per task instead of the rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    md5,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_json,
    when,
    year,
)

from revtrail.functions.times import month_start, seconds_between
from revtrail.model import Level
from revtrail.operators.changes import CHANGE_COLUMNS
from revtrail.operators.timeline import before
from revtrail.plans.lookups import look_up, get_timestamped_revisions
from revtrail.plans.trails import (
    union_all_snapshots,
    union_per_level,
    build_revision_trail,
    build_time_trail,
)
from revtrail.sources.tables import Source, open_tables
from revtrail.sources.workspace import stage

# 2 ** 15 hashes per sketch: exact up to that many entities, with a standard error of 0.55% beyond.
THETA_LOG_SIZE = 15

# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# A frequent-items sketch tracking m items has an error of at most 3.5 / m of the total count. This factor keeps it
# below min_share / 4. Task sketches are first merged in MERGE_FAN_IN groups, so no single task merges them all.
ITEMS_PER_INVERSE_SHARE = 16
MERGE_FAN_IN = 256


def approx_distinct_edited(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct entities saved per month and per trailing twelve-month window.

    Theta sketches retain the smallest hashes, so row order and duplicates do not affect the estimates.
    """
    tables = open_tables(spark, source)
    revision_months = get_timestamped_revisions(tables).select(
        "rev", month_start(col("revtstmp")).alias("month")
    )
    sketches = (
        look_up(union_all_snapshots(tables), revision_months, "rev")
        .groupBy("entity_type", "month")
        .agg(theta_sketch_agg("identifier", THETA_LOG_SIZE).alias("sketch"))
        .withColumn("months_later", explode(sequence(lit(0), lit(11))))
    )
    current_month_sketch = when(col("months_later") == 0, col("sketch"))
    estimates = sketches.groupBy(
        "entity_type", add_months("month", "months_later").alias("month_start")
    ).agg(
        theta_sketch_estimate(
            theta_union_agg(current_month_sketch, THETA_LOG_SIZE)
        ).alias("month_entities"),
        theta_sketch_estimate(theta_union_agg("sketch", THETA_LOG_SIZE)).alias(
            "year_entities"
        ),
    )
    return estimates.where(col("month_entities") > 0)


def approx_edit_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quantiles of the time between an entity's consecutive saves, by level and year of the later save."""
    tables = open_tables(spark, source)

    def compute_intervals(_: Level, audit: DataFrame) -> DataFrame:
        snapshot_pairs = build_time_trail(
            audit, get_timestamped_revisions(tables), fields=[]
        ).successors("revtstmp")
        seconds = seconds_between(before("revtstmp"), col("revtstmp"))
        return snapshot_pairs.select(
            year("revtstmp").alias("save_year"), seconds.alias("seconds")
        )

    quantiles = percentile_approx(
        "seconds", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        union_per_level(tables, compute_intervals)
        .groupBy("entity_type", "save_year")
        .agg(
            count("*").alias("interval_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_frequent_changes(
    spark: SparkSession, source: Source, min_share: float = 0.002
) -> DataFrame:
    """Find the most frequent old-to-new value changes on requirements, with approximate counts.

    Changes making up at least ``min_share`` of the total are always included; those below half that never are.
    The sketches count fixed-size hashes regardless of value length, and the top items' values are joined back after.
    """
    changes = build_revision_trail(
        open_tables(spark, source)["requirement_aud"]
    ).changes()
    changes = stage(
        changes.select(
            *CHANGE_COLUMNS, md5(to_json(array(*CHANGE_COLUMNS))).alias("item")
        )
    )
    items = changes.select(
        "item", pmod(spark_partition_id(), MERGE_FAN_IN).alias("group")
    )
    max_tracked = int(ITEMS_PER_INVERSE_SHARE / min_share)
    top_k = int(2 / min_share)
    # The sketch functions are only available in SQL.
    sketches = items.groupBy("group").agg(
        expr(f"approx_top_k_accumulate(item, {max_tracked})").alias("sketch"),
        count("*").alias("changes"),
    )
    # Combining fails on empty input. Group by a constant, which unlike a global aggregate never has an empty group.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("changes").alias("changes"),
    )
    top_items = expr(f"approx_top_k_estimate(sketch, {top_k})")
    frequent = merged.select("changes", inline(top_items)).where(
        col("count") >= 0.75 * min_share * col("changes")
    )
    # Safe to broadcast: there are at most ``top_k`` hashes.
    heavy_hitters = broadcast(
        stage(frequent.select("item", col("count").alias("estimated_count")))
    )
    return look_up(changes, heavy_hitters, "item").drop("item").distinct()
