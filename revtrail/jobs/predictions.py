"""ML and forecasting jobs that use the audit trail to suggest data corrections and plan reviews."""

import logging
from datetime import datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    date_add,
    datediff,
    floor,
    get,
    lit,
    log2,
    lower,
    max_by,
    pmod,
    regexp_extract_all,
    struct,
    trim,
    when,
)

from revtrail.functions.times import TimestampLike, as_datetime, timestamp_literal
from revtrail.model import BY_REVISION, BY_TIME, is_deletion
from revtrail.operators.combine import get_latest_rows
from revtrail.operators.scoring import area_under_roc, compute_fraction_where
from revtrail.plans.lookups import look_up, get_timestamped_revisions, with_exists_flag
from revtrail.sources.csv_files import write_csv
from revtrail.sources.tables import Source, open_tables
from revtrail.sources.workspace import resolve_output_folder, stage

# Requirements whose id is divisible by this form the holdout set used to evaluate the model.
HOLDOUT_MODULUS = 5
FEATURE_BUCKETS = 2**14
FEATURE_SMOOTHING = 0.002

ACTIVE_STATUS = "Active"
RISK_FEATURES = ("saves_grade", "idle_grade", "age_grade", "is_active")

FORECAST_HALF_LIFE_DAYS = 56

log = logging.getLogger(__name__)


def specimen_type_suggestions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Suggest a specimen type for requirements that reports exclude because their code is missing or unknown.

    A Naive Bayes classifier is trained in one pass on the label's words, the storage type and the log-binned quantity.
    The result also includes the holdout set, and the holdout accuracy is logged and saved.
    """
    tables = open_tables(spark, source)
    snapshots = tables["requirement_aud"].select(
        "identifier",
        "rev",
        "revtype",
        "specimen_type_id",
        "spec_req_label",
        "storage_type",
        "quantity",
    )
    current = get_latest_rows(snapshots, ["identifier"], BY_REVISION).where(
        ~is_deletion()
    )
    is_holdout = col("identifier") % HOLDOUT_MODULUS == 0
    row_kind = (
        when(~col("is_known"), "missing")
        .when(is_holdout, "holdout")
        .otherwise("training")
    )
    examples = with_exists_flag(
        current, "specimen_type_id", tables["coded_values"], "is_known"
    ).select(
        "identifier",
        row_kind.alias("row_kind"),
        col("specimen_type_id").alias("recorded_type_id"),
        _type_feature_tokens().alias("clues"),
    )
    examples = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=FEATURE_BUCKETS
    ).transform(stage(examples))
    is_training = col("row_kind") == "training"
    suggestions = _with_suggested_type(
        examples.where(is_training), examples.where(~is_training)
    )
    suggestions = stage(
        suggestions.select(
            "identifier",
            "row_kind",
            "recorded_type_id",
            "suggested_type_id",
            "confidence",
        )
    )
    holdout = suggestions.where(col("row_kind") == "holdout")
    accuracy = compute_fraction_where(
        holdout, col("suggested_type_id").eqNullSafe(col("recorded_type_id"))
    )
    _write_quality_metric(
        spark,
        resolve_output_folder(spark, output, "specimen_type_suggestions"),
        "holdout_accuracy",
        accuracy,
    )
    return suggestions


def re_edit_risk(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: TimestampLike = "2024-07-01",
    horizon_days: int = 180,
) -> DataFrame:
    """Predict the probability that each requirement will be saved again within the horizon.

    A logistic regression is trained on the horizon that ends at the cutoff: features are computed as of its start,
    and the label is whether the requirement was saved during it. Data after the cutoff is used only for
    ``saved_again`` and the area under the ROC curve, which is logged and saved.
    """
    tables = open_tables(spark, source)
    as_of = as_datetime(cutoff)
    horizon = timedelta(days=horizon_days)
    revisions = get_timestamped_revisions(tables).where(
        col("revtstmp") < timestamp_literal(as_of + horizon)
    )
    snapshots = (
        tables["requirement_aud"]
        .select("identifier", "rev", "revtype", "activity_status")
        .distinct()
    )
    examples = stage(
        look_up(snapshots, revisions, "rev")
        .groupBy("identifier")
        .agg(
            _risk_features_and_label(as_of - horizon, as_of).alias("past"),
            _risk_features_and_label(as_of, as_of + horizon).alias("now"),
        )
    )
    scored = _with_risk_score(
        training=examples.where("past.existed").select("past.*"),
        rows=examples.where("now.existed").select("identifier", "now.*"),
    )
    scored = stage(scored.select("identifier", "past_snapshots", "saved_again", "risk"))
    roc_auc = area_under_roc(scored, "risk", "saved_again")
    _write_quality_metric(
        spark,
        resolve_output_folder(spark, output, "re_edit_risk"),
        "area_under_roc",
        roc_auc,
    )
    return scored


def revision_volume_forecast(
    spark: SparkSession,
    source: Source,
    cutoff: TimestampLike = "2024-11-01",
    horizon_days: int = 56,
) -> DataFrame:
    """Forecast daily revision counts from the cutoff onward and return them with the actual counts.

    A day's forecast is the exponentially weighted mean of the same weekday over the full history before the cutoff.
    From the first revision onward, days without revisions count as zero.
    """
    cutoff_date = lit(as_datetime(cutoff).date())
    day_offset = col("day")
    revision_count = col("saves")
    revisions = get_timestamped_revisions(open_tables(spark, source))
    revision_days = revisions.select(
        datediff(col("revtstmp").cast("date"), cutoff_date).alias("day")
    )
    active_days = stage(
        revision_days.where(day_offset < horizon_days)
        .groupBy("day")
        .agg(count("*").alias("saves"))
    )
    start_offset = min(active_days.agg(F.min(day_offset)).first()[0] or 0, 0)
    date_spine = spark.range(start_offset, horizon_days).select(
        col("id").cast("int"), lit(0)
    )
    daily_counts = (
        active_days.union(date_spine)
        .groupBy("day")
        .agg(F.sum(revision_count).alias("saves"))
    )
    daily_counts = daily_counts.withColumn("weekday", pmod(day_offset, 7))

    weight = F.pow(0.5, -day_offset / FORECAST_HALF_LIFE_DAYS)
    weekday_means = daily_counts.where(day_offset < 0).groupBy("weekday")
    weekday_means = weekday_means.agg(
        F.round(F.sum(weight * revision_count) / F.sum(weight), 6).alias("usual")
    )
    return look_up(
        daily_counts.where(day_offset >= 0), weekday_means, "weekday", "left"
    ).select(
        date_add(cutoff_date, day_offset).alias("save_date"),
        revision_count.alias("actual_count"),
        coalesce("usual", lit(0.0)).alias("forecast_count"),
    )


def _write_quality_metric(
    spark: SparkSession, folder: str, measure: str, value: float | None
) -> None:
    log.info("%s: %s", measure, value)
    write_csv(
        spark.range(1, numPartitions=1).select(
            lit(value).cast("double").alias(measure)
        ),
        f"{folder}/quality",
    )


def _type_feature_tokens() -> Column:
    """Build feature tokens from the label's words, the storage type and the quantity binned by half powers of two."""
    words = regexp_extract_all(
        lower(coalesce("spec_req_label", lit(""))), lit(r"\p{L}+"), 0
    )
    storage_token = concat_ws("=", lit("storage"), lower(trim("storage_type")))
    quantity_token = concat_ws(
        "=", lit("quantity"), floor(2 * log2("quantity")).cast("string")
    )
    return concat(words, array(storage_token, quantity_token))


def _with_suggested_type(training: DataFrame, rows: DataFrame) -> DataFrame:
    if training.isEmpty():
        return rows.withColumns(
            {"suggested_type_id": lit(None).cast("long"), "confidence": lit(0.0)}
        )
    indexer = StringIndexer(inputCol="recorded_type_id", outputCol="label").fit(
        training
    )
    model = NaiveBayes(smoothing=FEATURE_SMOOTHING).fit(indexer.transform(training))
    type_ids = lit([int(label) for label in indexer.labels]).cast("array<bigint>")
    return model.transform(rows).withColumns(
        {
            "suggested_type_id": get(type_ids, col("prediction").cast("int")),
            "confidence": array_max(vector_to_array(col("probability"))),
        }
    )


def _risk_features_and_label(as_of: datetime, horizon_end: datetime) -> Column:
    """Aggregate a requirement's snapshots into its features just before ``as_of`` and its ``saved_again`` label.

    Numeric features are binned by powers of two. That leaves a few thousand combinations regardless of the number of
    requirements, so the model is fitted to exact counts instead of scanning all rows in every iteration.
    """
    revision_time = col("revtstmp")
    is_past = revision_time < timestamp_literal(as_of)
    sort_key = when(is_past, struct(*BY_TIME))

    def log2_bin(amount: Column) -> Column:
        return floor(log2(amount + 1))

    def days_since(past_time: Column) -> Column:
        return datediff(lit(as_of.date()), past_time.cast("date"))

    return struct(
        max_by(~is_deletion(), sort_key).alias("existed"),
        count_if(is_past).alias("past_snapshots"),
        bool_or(~is_past & (revision_time < timestamp_literal(horizon_end))).alias(
            "saved_again"
        ),
        log2_bin(count_if(is_past)).alias("saves_grade"),
        log2_bin(days_since(F.max(when(is_past, revision_time)))).alias("idle_grade"),
        log2_bin(days_since(F.min(when(is_past, revision_time)))).alias("age_grade"),
        max_by(col("activity_status").eqNullSafe(ACTIVE_STATUS), sort_key).alias(
            "is_active"
        ),
    )


def _with_risk_score(training: DataFrame, rows: DataFrame) -> DataFrame:
    weighted_examples = training.groupBy(
        *RISK_FEATURES, col("saved_again").cast("double").alias("label")
    ).count()
    # A single sorted file fixes the floating-point summation order, which makes the fitted model deterministic.
    weighted_examples = stage(
        weighted_examples.repartition(1).sortWithinPartitions(*RISK_FEATURES, "label")
    )
    label_counts = dict(weighted_examples.groupBy("label").sum("count").take(2))
    if len(label_counts) < 2:
        return rows.withColumn(
            "risk",
            lit((label_counts.get(1.0, 0) + 1) / (sum(label_counts.values()) + 2)),
        )
    assembler = VectorAssembler(inputCols=list(RISK_FEATURES), outputCol="features")
    model = Pipeline(
        stages=[assembler, LogisticRegression(weightCol="count", regParam=0.001)]
    ).fit(weighted_examples)
    return model.transform(rows).withColumn(
        "risk", vector_to_array(col("probability"))[1]
    )
