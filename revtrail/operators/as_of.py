"""Point-in-time joins that look up another entity's state as of a snapshot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from revtrail.functions.columns import column, columns
from revtrail.operators.combine import union_by_name
from revtrail.operators.timeline import Timeline, running_last_non_null


def as_of_join(
    df: DataFrame,
    states: DataFrame,
    key: str,
    order_col: str,
    id_cols: Sequence[str],
    strictly_before: bool = False,
) -> DataFrame:
    """Join each distinct row to the latest state with the same ``key`` as of the row's ``order_col``.

    Both sides are unioned into one timeline and the states are forward-filled, so the cost scales with the sum of
    the input sizes. A range join would instead pair every row with every state of the same key.

    Args:
        df: The left side of the join. Rows with a null key or no state yet get null state columns.
        states: ``key``, ``order_col`` and the columns to add. Rows sharing the first two must be exact duplicates.
        key: The join key column.
        order_col: The column that orders both sides. It must not be null in ``df``.
        id_cols: The columns that, with ``key`` and ``order_col``, identify a distinct row of ``df``.
        strictly_before: Whether to exclude states with the same ``order_col`` value as the row.
    """
    state = struct(
        columns(name for name in states.columns if name not in (key, order_col))
    )
    keyed_states = states.where(column(key).isNotNull()).select(
        column(key), column(order_col), state.alias("_state")
    )
    combined = union_by_name(
        [
            df.withColumn("_turn", lit(0)),
            keyed_states.withColumn("_turn", lit(1 if strictly_before else -1)),
        ]
    )
    timeline = Timeline.of(combined, [key], [order_col, "_turn", *id_cols])
    forward_filled = timeline.with_running(
        combined, {"_state": running_last_non_null(col("_state"))}
    )
    return forward_filled.where(col("_turn") == 0).select(
        *columns(df.columns), "_state.*"
    )
