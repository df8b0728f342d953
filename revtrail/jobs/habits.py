"""Author activity profiling and anomaly detection for revisions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    log2,
    map_from_entries,
    posexplode_outer,
    struct,
    transform,
    when,
)

from revtrail.functions.audit_names import stored_name
from revtrail.functions.times import is_weekend
from revtrail.model import Level, is_deletion
from revtrail.operators.changes import has_changed
from revtrail.operators.combine import join_group_aggregate
from revtrail.operators.timeline import HAS_PREVIOUS, Timeline, running_count
from revtrail.plans.lookups import look_up, get_revisions_with_time_and_user
from revtrail.plans.trails import union_per_level, build_revision_trail
from revtrail.sources.tables import Source, Tables, open_tables
from revtrail.sources.workspace import stage

NIGHT_STARTS_AT, NIGHT_ENDS_AT = 18, 6
BULK_MIN_REQUIREMENTS = 5
HABIT_SHARES = ("weekend_share", "night_share", "bulk_share")
CLUSTER_SEED = 1

HOURS_PER_SLOT = 3
NOTHING_TOUCHED = "nothing touched"
# Weight of the global prior, in revisions. Smoothing keeps scores stable for authors with little history.
PRIOR_REVISIONS = 10

# Sentinel feature added to every revision, so the feature counts also give each author's revision count.
_ANY = "any"


def editor_profiles(
    spark: SparkSession, source: Source, min_revisions: int = 10, clusters: int = 4
) -> DataFrame:
    """Cluster authors with k-means by their shares of weekend, night and bulk revisions."""
    tables = open_tables(spark, source)
    revision_sizes = (
        tables["requirement_aud"]
        .groupBy("rev")
        .agg(count_distinct("identifier").alias("requirements"))
    )
    bulk_revisions = revision_sizes.where(col("requirements") >= BULK_MIN_REQUIREMENTS)
    hour = F.hour("revtstmp")
    flags = (
        is_weekend(col("revtstmp")),
        (hour >= NIGHT_STARTS_AT) | (hour < NIGHT_ENDS_AT),
        col("requirements").isNotNull(),
    )
    shares = [
        (count_if(flag) / count("*")).alias(name)
        for name, flag in zip(HABIT_SHARES, flags)
    ]
    by_author = look_up(
        get_revisions_with_time_and_user(tables), bulk_revisions, "rev", "left"
    ).groupBy("user_id")
    profiles = by_author.agg(count("*").alias("revision_count"), *shares)
    profiles = stage(profiles.where(col("revision_count") >= min_revisions))
    if profiles.isEmpty():
        return profiles.withColumn("cluster_no", lit(0))
    feature_vectors = VectorAssembler(
        inputCols=list(HABIT_SHARES), outputCol="features"
    ).transform(profiles)
    model = KMeans(
        k=clusters, seed=CLUSTER_SEED, maxIter=50, predictionCol="cluster_no"
    ).fit(feature_vectors)
    return model.transform(feature_vectors).drop("features")


def unusual_revisions(spark: SparkSession, source: Source) -> DataFrame:
    """Rank revisions by how anomalous their time, size and changed fields are for their author.

    A revision's features are its time bucket, its size bucket, and what it changed, created or deleted. Each feature
    is scored by its surprisal in bits, given the author's other revisions. ``score`` sums the time score, the size
    score and the highest change score; ``rarest_change`` names that change. Rank 1 is the most anomalous. Revisions
    with no audit rows are scored normally, with their own size bucket and change feature. Revisions without an
    author or timestamp cannot be scored and are excluded.
    """
    revisions = stage(_with_revision_features(open_tables(spark, source)))
    surprisal = col("surprise")
    change_scores = transform(
        "changes",
        lambda name: struct(surprisal[name].alias("bits"), name.alias("name")),
    )
    scored = (
        join_group_aggregate(
            revisions, _surprise_per_author(revisions), ["user_id"], "inner"
        )
        .withColumn("rarest", array_max(change_scores))
        .select(
            "rev",
            "user_id",
            "revtstmp",
            "entity_count",
            col("rarest.name").alias("rarest_change"),
            surprisal[col("time_slot")].alias("time_score"),
            surprisal[col("size_class")].alias("size_score"),
            col("rarest.bits").alias("change_score"),
        )
    )
    score = F.round(col("time_score") + col("size_score") + col("change_score"), 4)
    scored = stage(scored.withColumn("score", score)).withColumn(
        "_ordinariness", -col("score")
    )
    ranking = Timeline.of(scored, [], ["_ordinariness", "rev"])
    return ranking.with_running(
        scored, {"rank_no": running_count()}, has_copies=False
    ).drop("_ordinariness")


def _with_revision_features(tables: Tables) -> DataFrame:
    """Return scorable revisions with their ``entity_count``, ``time_slot``, ``size_class`` and set of ``changes``."""

    def extract_changes(level: Level, audit: DataFrame) -> DataFrame:
        trail = build_revision_trail(audit)
        field_tokens = [
            when(has_changed(name), f"{level.name}.{stored_name(name)}")
            for name in trail.fields
        ]
        change_tokens = (
            when(is_deletion(), array(lit(f"{level.name} deleted")))
            .when(~col(HAS_PREVIOUS), array(lit(f"{level.name} created")))
            .otherwise(array_compact(array(field_tokens)))
        )
        exploded = trail.compared().select(
            "rev", posexplode_outer(change_tokens).alias("place", "change")
        )
        return exploded.fillna({"place": 0, "change": f"{level.name} saved unchanged"})

    # The size of the collected set is bounded by the number of audited fields.
    revision_changes = (
        union_per_level(tables, extract_changes)
        .groupBy("rev")
        .agg(
            count_if(col("place") == 0).alias("entity_count"),
            collect_set("change").alias("changes"),
        )
    )
    day_type = when(is_weekend(col("revtstmp")), "weekend").otherwise("weekday")
    revisions = look_up(
        get_revisions_with_time_and_user(tables), revision_changes, "rev", "left"
    ).fillna(0, "entity_count")
    return revisions.withColumns(
        {
            "changes": coalesce("changes", array(lit(NOTHING_TOUCHED))),
            "time_slot": _feature_token(
                day_type, floor(F.hour("revtstmp") / HOURS_PER_SLOT)
            ),
            "size_class": _feature_token(
                lit("size"), ceil(log2(col("entity_count") + 1))
            ),
        }
    )


def _surprise_per_author(revisions: DataFrame) -> DataFrame:
    """Return one row per ``user_id`` with a ``surprise`` map from each feature to its surprisal in bits."""
    features = concat(array(lit(_ANY), "time_slot", "size_class"), "changes")
    feature_counts = (
        revisions.select("user_id", explode(features).alias("trait"))
        .groupBy("user_id", "trait")
        .count()
    )
    feature_counts = stage(feature_counts)
    author_totals = feature_counts.where(col("trait") == _ANY).select(
        "user_id", col("count").alias("revisions")
    )
    priors = feature_counts.groupBy("trait").agg(
        (F.sum("count") / revisions.count()).alias("overall_share")
    )
    smoothed_count = col("count") - 1 + PRIOR_REVISIONS * col("overall_share")
    surprisal = F.round(
        log2((col("revisions") - 1 + PRIOR_REVISIONS) / smoothed_count), 4
    )
    return (
        join_group_aggregate(
            look_up(feature_counts, author_totals, "user_id"),
            priors,
            ["trait"],
            "inner",
        )
        .groupBy("user_id")
        .agg(
            map_from_entries(collect_list(struct("trait", surprisal))).alias("surprise")
        )
    )


def _feature_token(kind: Column, bucket: Column) -> Column:
    return concat_ws(" ", kind, bucket.cast("string"))
