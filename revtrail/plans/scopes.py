"""Filter the input tables by protocol or parent requirement before joining them."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from revtrail.model import EVENT, PROTOCOL, REQUIREMENT, Level
from revtrail.operators.combine import is_single_split, union_by_name
from revtrail.plans.lookups import look_up
from revtrail.session import run_concurrently
from revtrail.sources.tables import Tables
from revtrail.sources.workspace import is_large, stage

# The protocols or parents a job covers: a list of IDs, a single-column DataFrame of IDs, or None for all.
Scope = Sequence[int] | DataFrame | None

MAX_LISTED_IDS = 500
# Scopes with more IDs than this use a shuffle hash join, which avoids sorting the large table being filtered.
MAX_BROADCAST_IDS = 100_000


def filter_tables_to_scope(
    tables: Tables, levels: Sequence[Level], protocols: Scope, parents: Scope = None
) -> Tables:
    """Filter the tables to the rows needed to build the histories of ``levels`` within a scope.

    Each filtered table is read once and staged. This gives Spark accurate size statistics, so a small scope can filter
    the next large table without shuffling it. ``parents`` selects the direct children of the given requirements.
    """
    if protocols is None and parents is None:
        return tables
    filtered_tables, large_tables = {}, set()

    def filter_and_stage(table: str, **scopes: Scope) -> DataFrame:
        df = tables.scan(table)
        if is_large(df):
            large_tables.add(table)
        for name, scope in scopes.items():
            scope = _collect_ids_if_small(scope) if tables.is_live else scope
            df = filter_to_scope(
                df,
                name,
                _with_hash_join_hint(scope) if table in large_tables else scope,
            )
        filtered_tables[table] = stage(df)
        return filtered_tables[table]

    def get_scoped_revisions(level: Level) -> DataFrame:
        if level == REQUIREMENT:
            live_df = filter_and_stage(
                level.live_table,
                collection_protocol_event_id=event_ids,
                parent_specimen_id=parents,
            )
            entity_ids = live_df.select("identifier")
        else:
            entity_ids = event_ids if level == EVENT else protocols
        revisions_df = filter_and_stage(
            level.audit_table, identifier=entity_ids
        ).select("rev")
        # A single revision may appear for many entities in a large scope.
        return (
            revisions_df if is_single_split(revisions_df) else revisions_df.distinct()
        )

    event_ids = None
    if protocols is not None and list(levels) != [PROTOCOL]:
        event_ids = filter_and_stage(
            EVENT.live_table, collection_protocol_id=protocols
        ).select("identifier")
    filter_and_stage(
        "revisions",
        rev=union_by_name(
            run_concurrently(
                tables.spark,
                *(partial(get_scoped_revisions, level) for level in levels),
            )
        ),
    )
    scoped_tables = tables.replacing(**filtered_tables)
    scoped_tables.small.update(
        table for table, df in filtered_tables.items() if is_single_split(df)
    )
    if large_tables:
        scoped_tables.hashed.update(
            table
            for table, df in filtered_tables.items()
            if df.count() > MAX_BROADCAST_IDS
        )
    return scoped_tables


def filter_to_scope(rows: DataFrame, name: str, scope: Scope) -> DataFrame:
    """Keep rows whose column ``name`` matches an ID in the scope. An ID list is pushed down to the scan."""
    if scope is None:
        return rows
    if isinstance(scope, DataFrame):
        return look_up(rows, scope.toDF(name), name, "left_semi")
    return rows.where(col(name).isin(list(scope)))


def _with_hash_join_hint(scope: Scope) -> Scope:
    """Add a broadcast or shuffle hash join hint to a DataFrame scope, based on its row count."""
    if not isinstance(scope, DataFrame):
        return scope
    return scope.hint(
        "shuffle_hash" if scope.count() > MAX_BROADCAST_IDS else "broadcast"
    )


def _collect_ids_if_small(scope: Scope) -> Scope:
    """Collect a DataFrame of at most ``MAX_LISTED_IDS`` IDs into a list, so the database can use index lookups."""
    if not isinstance(scope, DataFrame):
        return scope
    ids = [row[0] for row in scope.dropna().distinct().take(MAX_LISTED_IDS + 1)]
    return ids if len(ids) <= MAX_LISTED_IDS else scope
