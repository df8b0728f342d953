"""Join snapshots to their revisions, authors, owners and coded values.

Spark broadcasts a join side whose measured size is below the threshold, shuffles it otherwise, and handles skewed keys
adaptively. Owner and revision lookups get a broadcast hint only if their scope is known to be small. Narrow tables are
joined to each other first, so the wide audit rows are shuffled only by entity and by revision.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from revtrail.functions.values import full_name
from revtrail.sources.tables import Tables
from revtrail.sources.workspace import is_large, is_small


def revisions(tables: Tables) -> DataFrame:
    """Return ``rev``, ``user_id`` and ``revtstmp`` for every revision."""
    return tables["revisions"].select("rev", "user_id", "revtstmp")


def get_timestamped_revisions(tables: Tables) -> DataFrame:
    """Return the revisions with a non-null timestamp."""
    return revisions(tables).where(col("revtstmp").isNotNull())


def get_revisions_with_time_and_user(tables: Tables) -> DataFrame:
    """Return the revisions with a non-null timestamp and user ID."""
    return get_timestamped_revisions(tables).where(col("user_id").isNotNull())


def with_revision(df: DataFrame, tables: Tables, how: str = "left") -> DataFrame:
    """Append the ``user_id`` and ``revtstmp`` of each row's revision."""
    return look_up(df, revisions(tables), "rev", how)


def get_user_names(
    tables: Tables, id_alias: str = "user_id", name_alias: str = "user_name"
) -> DataFrame:
    """Return each user's ID and full name under the given column aliases."""
    name = full_name(col("first_name"), col("last_name"))
    return tables["app_users"].select(
        col("identifier").alias(id_alias), name.alias(name_alias)
    )


def get_revisions_with_authors(tables: Tables, how: str = "inner") -> DataFrame:
    """Return revisions with their author's ``user_name``. A left join also keeps revisions with unknown authors."""
    return _with_join_hint(
        join_text_lookup(revisions(tables), get_user_names(tables), how),
        tables,
        "revisions",
    )


def get_code_lookup(tables: Tables, id_alias: str, text_alias: str) -> DataFrame:
    """Return each coded value's ID and text under the given column aliases."""
    return tables["coded_values"].select(
        col("identifier").alias(id_alias), col("value").alias(text_alias)
    )


def get_event_owners(tables: Tables) -> DataFrame:
    """Live events of live protocols: ``identifier``, ``collection_point_label``, ``cpid``, ``short_title``."""
    events = tables["protocol_events"].select(
        "identifier",
        "collection_point_label",
        col("collection_protocol_id").alias("cpid"),
    )
    titles = tables["protocols"].select(col("identifier").alias("cpid"), "short_title")
    return _with_join_hint(look_up(events, titles, "cpid"), tables, "protocol_events")


def get_requirement_owners(
    tables: Tables, event_context: DataFrame | None = None
) -> DataFrame:
    """Return live requirements of live events: ``identifier``, ``live_parent_id``, ``sr_name``, ``cpeid``, ``cpid``.

    ``event_context`` supplies additional columns and has one row per ``cpeid``.
    """
    requirements = tables["requirements"].select(
        "identifier",
        col("parent_specimen_id").alias("live_parent_id"),
        col("spec_req_label").alias("sr_name"),
        col("collection_protocol_event_id").alias("cpeid"),
    )
    events = tables["protocol_events"].select(
        col("identifier").alias("cpeid"), col("collection_protocol_id").alias("cpid")
    )
    if event_context is not None:
        events = look_up(events, event_context, "cpeid", "left")
    return _with_join_hint(
        look_up(requirements, events, "cpeid"), tables, "requirements"
    )


def with_exists_flag(
    df: DataFrame, foreign_key: str, referenced_df: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether ``foreign_key`` matches an identifier in ``referenced_df``."""
    existing_keys = referenced_df.select(
        col("identifier").alias(foreign_key), lit(True).alias(flag_column)
    )
    return look_up(df, existing_keys, foreign_key, "left").withColumn(
        flag_column, col(flag_column).isNotNull()
    )


def join_text_lookup(
    df: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join an ID-to-text lookup table. If it is small and ``df`` is large, broadcast it to avoid a shuffle."""
    return look_up(
        df,
        broadcast(lookup_df) if is_large(df) and is_small(lookup_df) else lookup_df,
        lookup_df.columns[0],
        how,
    )


def look_up(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join on ``join_key``, keeping the column order of ``df`` and appending the non-key columns of ``lookup_df``."""
    renamed_lookup_df = lookup_df.withColumnRenamed(join_key, "_lookup_key")
    return df.join(renamed_lookup_df, col(join_key) == col("_lookup_key"), how).drop(
        "_lookup_key"
    )


def _with_join_hint(
    enriched_df: DataFrame, tables: Tables, table_name: str
) -> DataFrame:
    """Add a join hint to an enriched table based on the size of its source table.

    A lookup adds no rows, but Spark would estimate the result's size as the product of both sides. For a large table,
    a shuffle hash join builds on this narrow side, which avoids sorting the wide snapshots.
    """
    if table_name in tables.small:
        return broadcast(enriched_df)
    return (
        enriched_df.hint("shuffle_hash")
        if table_name in tables.hashed or is_large(tables[table_name])
        else enriched_df
    )
