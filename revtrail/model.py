"""The audited entity hierarchy and its table schemas.

A collection protocol has events, and an event has specimen requirements. Every save creates a revision and writes a
full snapshot of each affected entity to that level's audit table. Snapshots with the same ``identifier`` and
``rev`` are duplicates. The live tables hold current values.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

# Values of ``revtype``.
CREATION = 0
EDIT = 1
DELETION = 2

SNAPSHOT_KEY = ["identifier", "rev"]
METADATA_COLUMNS = ("identifier", "rev", "revtype")
FLAG_SUFFIX = "_mod"

# Sort keys: commit order, and timestamp order with commit order as the tiebreaker.
BY_REVISION = ("rev",)
BY_TIME = ("revtstmp", "rev")

# The standard audit table schemas. An installation may have additional columns.
AUDIT_SCHEMAS = {
    "protocol_aud": """
        identifier bigint, rev bigint, revtype int, title string, short_title string,
        principal_investigator_id bigint, irb_identifier string, review_board string, enrollment int,
        start_date date, end_date date, consent_waived int, activity_status string, description string,
        title_mod int, principal_investigator_id_mod int, activity_status_mod int
    """,
    "event_aud": """
        identifier bigint, rev bigint, revtype int, collection_protocol_id bigint, collection_point_label string,
        event_point int, time_unit string, clinical_status_id bigint, is_optional int, activity_status string,
        collection_point_label_mod int, event_point_mod int
    """,
    "requirement_aud": """
        identifier bigint, rev bigint, revtype int, collection_protocol_event_id bigint, parent_specimen_id bigint,
        spec_req_label string, pathological_status_id bigint, specimen_type_id bigint, quantity decimal(12,2),
        storage_type string, lead_time int, print_label int, activity_status string, notes string,
        spec_req_label_mod int, specimen_type_id_mod int, quantity_mod int, storage_type_mod int
    """,
}


@dataclass(frozen=True)
class Level:
    """A hierarchy level, with its audit and live tables and the foreign key from its live table to its parent."""

    name: str
    audit_table: str
    live_table: str
    label_column: str
    owner_table: str | None = None
    owner_column: str | None = None


PROTOCOL = Level(
    name="protocol",
    audit_table="protocol_aud",
    live_table="protocols",
    label_column="short_title",
)
EVENT = Level(
    name="event",
    audit_table="event_aud",
    live_table="protocol_events",
    label_column="collection_point_label",
    owner_table="protocols",
    owner_column="collection_protocol_id",
)
REQUIREMENT = Level(
    name="requirement",
    audit_table="requirement_aud",
    live_table="requirements",
    label_column="spec_req_label",
    owner_table="protocol_events",
    owner_column="collection_protocol_event_id",
)
LEVELS = (PROTOCOL, EVENT, REQUIREMENT)


def get_standard_columns(table: str) -> list[str]:
    """Return the column names in an audit table's standard schema, or an empty list for any other table."""
    return AUDIT_SCHEMAS.get(table, "").split()[::2]


def get_audited_fields(audit_df: DataFrame) -> list[str]:
    """Return an audit table's data columns in schema order, excluding metadata and modification flags."""
    return [
        name
        for name in audit_df.columns
        if name.lower() not in METADATA_COLUMNS
        and not name.lower().endswith(FLAG_SUFFIX)
    ]


def is_deletion() -> Column:
    """Check whether a snapshot records a deletion. False if ``revtype`` is null or unknown."""
    return col("revtype").eqNullSafe(DELETION)


def is_edit() -> Column:
    """Check whether a snapshot records an edit. False if ``revtype`` is null or unknown."""
    return col("revtype").eqNullSafe(EDIT)
