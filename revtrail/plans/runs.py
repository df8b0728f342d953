"""Join a large audit table in one shuffle that leaves each entity's snapshots in a contiguous run sorted by revision.

Only the snapshot keys are shuffled for the revision join. The result is then co-partitioned by entity with the wide
snapshots and the owners. Adjacent rows in a run share their owners and most values, so downstream files and shuffles
compress well.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import explode, first, lit, pmod, sequence, when, xxhash64

from revtrail.functions.columns import column
from revtrail.model import SNAPSHOT_KEY
from revtrail.operators.combine import union_by_name
from revtrail.operators.segments import HotGroups, find_hot_groups

SNAPSHOTS_PER_TASK = 250_000

_SHARE = "_share"
_IS_KEY = "_is_key"


@dataclass(frozen=True, eq=False)
class Runs:
    """A plan for partitioning an audit table's snapshots by entity.

    Attributes:
        tasks: The number of partitions. Scales with the row count to keep each task's sort small.
        hot: The skewed entities, if any, whose snapshots are salted across partitions.
    """

    tasks: int
    hot: HotGroups | None

    @classmethod
    def of(cls, snapshots: DataFrame) -> "Runs":
        """Plan an audit table's partitioning from its row count and a sample of its IDs."""
        spark = snapshots.sparkSession
        num_partitions = max(
            math.ceil(snapshots.count() / SNAPSHOTS_PER_TASK),
            spark.sparkContext.defaultParallelism,
        )
        return cls(
            num_partitions, find_hot_groups(spark, ["identifier"], snapshots.sample)
        )

    @property
    def keys(self) -> tuple[str, ...]:
        """The partition keys of the joined rows. Only skewed entities are split across partitions."""
        return ("identifier", _SHARE) if self.hot else ("identifier",)

    def with_snapshots(self, keys_df: DataFrame, snapshots: DataFrame) -> DataFrame:
        """Prepend the matching snapshot's columns to each row of ``keys_df``. Every key must exist in ``snapshots``."""
        df = union_by_name(
            [
                snapshots.withColumn(_IS_KEY, lit(False)),
                keys_df.withColumn(_IS_KEY, lit(True)),
            ]
        )
        if self.hot:
            df = df.withColumn(_SHARE, pmod(xxhash64("rev"), self._shares()))
        snapshot_first_window = Window.partitionBy(*self.keys, "rev").orderBy(_IS_KEY)
        running_window = snapshot_first_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        snapshot_columns = {
            name: first(column(name)).over(running_window)
            for name in snapshots.columns
            if name not in SNAPSHOT_KEY
        }
        return (
            df.repartition(self.tasks, *self.keys)
            .withColumns(snapshot_columns)
            .where(_IS_KEY)
            .drop(_IS_KEY)
        )

    def with_owners(self, df: DataFrame, owners: DataFrame) -> DataFrame:
        """Join owners to the result of ``with_snapshots`` without reshuffling it.

        The ``identifier`` join key must have the same type on both sides.
        """
        if self.hot:
            owners = owners.withColumn(
                _SHARE, explode(sequence(lit(0), self._shares() - 1))
            )
        return df.join(owners, list(self.keys))

    def _shares(self) -> Column:
        return when(self.hot.is_hot, self.tasks).otherwise(1).cast("long")
