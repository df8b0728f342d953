"""Metrics for evaluating predictions against ground truth."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from revtrail.operators.timeline import Timeline, running_sum


def compute_fraction_where(df: DataFrame, condition: Column) -> float | None:
    """Return the fraction of rows that satisfy ``condition``, or None if the DataFrame is empty."""
    return df.agg(try_divide(count_if(condition), count("*"))).first()[0]


def area_under_roc(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """Compute ROC AUC, the probability that a positive row scores higher than a negative one.

    Ties count as half. Returns None unless both classes are present.
    """
    positives = col("positives")
    negatives = col("negatives")
    counts = df.groupBy(score_col).agg(
        count_if(col(label_col)).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
    )
    cumulative = Timeline.of(counts, [], [score_col]).with_running(
        counts, {"so_far": running_sum(negatives)}, has_copies=False
    )
    concordant_pairs = F.sum(positives * (col("so_far") - negatives / 2))
    return cumulative.agg(
        try_divide(concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives))
    ).first()[0]
