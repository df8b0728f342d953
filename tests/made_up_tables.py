"""Input tables for the tests. All names, values and malformed records are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from revtrail.streaming.feeds import STREAM_SCHEMAS

Rows = list[dict]

SCHEMAS = {
    **STREAM_SCHEMAS,
    "event_aud_later": STREAM_SCHEMAS["event_aud"],
    "app_users": "identifier bigint, first_name string, last_name string",
    "coded_values": "identifier bigint, value string, list_name string",
    "protocols": "identifier bigint, short_title string",
    "protocol_events": "identifier bigint, collection_protocol_id bigint, collection_point_label string",
    "requirements": """
        identifier bigint, collection_protocol_event_id bigint, parent_specimen_id bigint, spec_req_label string
    """,
    "history_lines": "file_id bigint, line_no int, line_text string",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz,
        o_orderpriority string
    """,
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "NA",
        "null",
        "007",
        "0",
        "1",
        "Blood draw",
        "blood  DRAW ",
        "draw Blood",
    ),
    *(
        "a,b",
        'say "hi"',
        "back\\slash\\",
        "tab\there",
        "two\nlines",
        "cr\r\nlf",
        "-",
        "1:x|y",
    ),
    *(
        "café",
        "cafe\N{COMBINING ACUTE ACCENT}",
        "\N{TEST TUBE} spare",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A} wide",
    ),
]


def write_table(path: Path, table: str, rows: Rows, complete: bool = True) -> None:
    """Write rows to one Parquet file, with the full schema if ``complete`` or else only the first row's columns."""
    tokens = [token.removesuffix(",") for token in SCHEMAS[table].split()]
    fields = [
        (name, ARROW_TYPES[dtype])
        for name, dtype in zip(tokens[::2], tokens[1::2])
        if complete or name in rows[0]
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(fields)), path)


def write_tables(folder: Path, tables: dict[str, Rows], complete: bool = True) -> str:
    """Write each table as a Parquet file in ``folder`` and return the folder path."""
    for table, rows in tables.items():
        write_table(folder / f"{table}.parquet", table, rows, complete)
    return str(folder)


def tuples_to_rows(columns: str, *rows: tuple) -> Rows:
    """Convert tuples to dicts keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def build_example_tables() -> dict[str, Rows]:
    """Build example tables with two protocols and nine revisions, one per day."""
    authors = [1, 1, 2, 2, 1, 1, 1, 3, 1]
    return {
        "app_users": tuples_to_rows(
            "identifier first_name last_name",
            (1, "Ada", "Lee"),
            (2, "Bo", "Kim"),
            (3, "Cy", None),
        ),
        "revisions": tuples_to_rows(
            "rev user_id revtstmp",
            *(
                (rev, user, datetime(2024, 1, rev, 9))
                for rev, user in enumerate(authors, 1)
            ),
        ),
        "protocols": tuples_to_rows("identifier short_title", (1, "LUNG"), (2, "SKIN")),
        "protocol_events": tuples_to_rows(
            "identifier collection_protocol_id collection_point_label",
            (10, 1, "Baseline"),
            (11, 1, "Week 2"),
        ),
        "requirements": tuples_to_rows(
            "identifier collection_protocol_event_id parent_specimen_id spec_req_label",
            (100, 10, None, "Draw"),
            (101, 11, None, "Biopsy"),
            (102, 11, 101, "Slide"),
        ),
        "coded_values": tuples_to_rows(
            "identifier value", (1, "Normal"), (2, "Blood"), (3, "Tissue")
        ),
        "protocol_aud": tuples_to_rows(
            "identifier rev revtype title title_mod principal_investigator_id enrollment",
            (1, 1, 0, "Lung", 1, 2, None),
            (1, 2, 1, "Lung v2", 1, None, None),
            (1, 3, 1, "Lung v2", 0, 2, 50),
            (2, 8, 0, "Skin", 1, 2, 1),
        ),
        "event_aud": tuples_to_rows(
            "identifier rev revtype event_point",
            (10, 4, 0, 0),
            (11, 5, 0, 7),
            (11, 6, 1, 14),
        ),
        "requirement_aud": tuples_to_rows(
            "identifier rev revtype pathological_status_id specimen_type_id quantity",
            (100, 4, 0, 1, 2, Decimal(5)),
            (100, 5, 1, 1, 2, Decimal(6)),
            (102, 7, 0, 1, 3, Decimal(6)),
            (102, 9, 1, 1, 3, None),
        ),
    }


def generate_edge_case_tables(seed: int = 7) -> dict[str, Rows]:
    """Generate random tables with nulls, duplicates, ties, cycles, dangling foreign keys and one hot key each."""
    rng = random.Random(seed)
    choice = rng.choice
    users = [1, 1, 1, 1, 0, 2, 3, 4, 5, 6, 99, None]
    codes = [0, 1, 2, 3, 4, 5, 1, 2, 3, 4, 5, 99, None]
    protocols = range(-1, 14)
    events = range(1, 31)
    requirements = range(1, 71)
    flags = [0, 1, 0, 1, 2, None]
    statuses = ["Active", "Active", "Closed", "closed", "Disabled", "", None]
    dates = [None, date(2022, 1, 31), date(2024, 2, 29), date(1999, 12, 31)]
    revs = sorted({-5, 0, 2**40, *rng.sample(range(1, 2**34), 400)})
    owner_protocols = [1, 1, 1, 1, *protocols, None]
    owner_events = [1, 1, 1, *events, None]
    parents = [None] * 25 + [3] * 10 + [*requirements]

    def sample_ids(ids: range) -> list[int]:
        return [
            identifier
            for identifier in ids
            if identifier in (1, 4) or rng.random() < 0.9
        ]

    protocol_fields = {
        **dict.fromkeys(
            ["title", "short_title", "irb_identifier", "review_board", "description"],
            EDGE_CASE_TEXTS,
        ),
        **dict.fromkeys(
            [
                "consent_waived",
                "title_mod",
                "principal_investigator_id_mod",
                "activity_status_mod",
            ],
            flags,
        ),
        **dict.fromkeys(["start_date", "end_date"], dates),
        "principal_investigator_id": users,
        "enrollment": [None, 0, 1, 10, -1],
        "activity_status": statuses,
    }
    event_fields = {
        **dict.fromkeys(["collection_point_label", "time_unit"], EDGE_CASE_TEXTS),
        **dict.fromkeys(
            ["is_optional", "collection_point_label_mod", "event_point_mod"], flags
        ),
        "collection_protocol_id": owner_protocols,
        "event_point": [None, -7, 0, 1, 30],
        "clinical_status_id": codes,
        "activity_status": statuses,
    }
    requirement_fields = {
        **dict.fromkeys(["spec_req_label", "storage_type"], EDGE_CASE_TEXTS),
        **dict.fromkeys(["pathological_status_id", "specimen_type_id"], codes),
        **dict.fromkeys(
            ["print_label", "spec_req_label_mod", "specimen_type_id_mod"], flags
        ),
        **dict.fromkeys(["quantity_mod", "storage_type_mod", "lead_time"], flags),
        "collection_protocol_event_id": owner_events,
        "parent_specimen_id": parents,
        "quantity": [None, *map(Decimal, ("0", "1", "0.05", "-2.50", "9999999999.99"))],
        "activity_status": statuses,
        "notes": [*EDGE_CASE_TEXTS, "long, " * 5_000],
    }
    requirement_aud = _generate_audit_rows(
        rng, requirements, 4, revs[:-1], requirement_fields
    )
    rows_to_update = {
        row["identifier"]: row for row in requirement_aud if row["identifier"] % 3 == 1
    }
    requirement_aud += [
        {**row, "rev": revs[-1], "storage_type": "Moved"}
        for row in rows_to_update.values()
    ]
    tables = {
        "revisions": _generate_revisions(rng, revs, users),
        "app_users": tuples_to_rows(
            "identifier first_name last_name",
            *(
                (user, choice(EDGE_CASE_TEXTS), choice(EDGE_CASE_TEXTS))
                for user in range(7)
            ),
        ),
        "coded_values": tuples_to_rows(
            "identifier value", *enumerate([None, "", "NA", "Blood", "Blood", "Tissue"])
        ),
        "protocols": tuples_to_rows(
            "identifier short_title",
            *((key, choice(EDGE_CASE_TEXTS)) for key in sample_ids(protocols)),
        ),
        "protocol_events": tuples_to_rows(
            "identifier collection_protocol_id collection_point_label",
            *(
                (
                    key,
                    1 if key == 1 else choice(owner_protocols),
                    choice(EDGE_CASE_TEXTS),
                )
                for key in sample_ids(events)
            ),
        ),
        "requirements": tuples_to_rows(
            "identifier collection_protocol_event_id parent_specimen_id spec_req_label",
            (4, 1, 3, "Synced"),
            *(
                (key, choice(owner_events), choice(parents), choice(EDGE_CASE_TEXTS))
                for key in sample_ids(range(1, 66))
                if key != 4
            ),
            *(
                (key, 2, parent, "Looped")
                for key, parent in {66: 66, 67: 68, 68: 69, 69: 67, 70: 69}.items()
            ),
        ),
        "protocol_aud": _generate_audit_rows(rng, protocols, 1, revs, protocol_fields),
        "event_aud": _generate_audit_rows(rng, events, 1, revs, event_fields),
        "requirement_aud": requirement_aud,
        "history_lines": _generate_history_lines(rng),
        "orders": _generate_orders(rng),
    }
    return {
        **tables,
        "event_aud_later": _generate_later_extract(
            rng, tables["event_aud"], event_fields
        ),
    }


def _generate_later_extract(
    rng: random.Random, earlier_rows: Rows, fields: dict[str, list]
) -> Rows:
    """Copy the snapshots, with a few modified, dropped, duplicated or moved to the next revision or a new entity."""
    rows = []
    for row in {(row["identifier"], row["rev"]): row for row in earlier_rows}.values():
        name = rng.choice(list(fields))
        edits = [
            {name: rng.choice(fields[name])},
            {"rev": row["rev"] + 1},
            {"identifier": row["identifier"] + 100},
        ]
        rows += [{**row, **rng.choice([{}] * 20 + edits)}] * rng.choice(
            [0, 2] + [1] * 20
        )
    return rows


def _generate_revisions(rng: random.Random, revs: list[int], users: list) -> Rows:
    """Generate revisions clustered around the jobs' default cutoffs and a daylight-saving gap."""
    days = [
        "2021-12-31",
        "2023-01-01",
        "2023-03-12T02:30",
        "2023-07-01",
        "2024-01-01",
        "2024-07-01",
        "2024-12-01",
    ]
    anchors = [datetime.fromisoformat(day) for day in [*days, "2025-01-01"]]
    offsets = [
        -86_400,
        -0.5,
        0,
        0,
        0.25,
        1,
        5,
        60,
        61.75,
        200,
        299,
        300,
        900,
        900.5,
        2_700,
        4_501,
    ]
    rows = []
    for index, rev in enumerate(revs):
        anchor = (
            rng.choice(anchors)
            if rng.random() < 0.05
            else anchors[index * len(anchors) // len(revs)]
        )
        timestamp = (
            None
            if rng.random() < 0.05
            else anchor + timedelta(seconds=rng.choice(offsets))
        )
        if rng.random() < 0.95:
            rows.append(
                {"rev": rev, "user_id": rng.choice(users), "revtstmp": timestamp}
            )
    return rows


def _generate_audit_rows(
    rng: random.Random,
    ids: range,
    hot_id: int,
    revs: list[int],
    fields: dict[str, list],
) -> Rows:
    rows = []
    for identifier in ids:
        state = {name: rng.choice(values) for name, values in fields.items()}
        num_revisions = (
            150 if identifier == hot_id else rng.choice([0, 1, 1, 2, 3, 6, 12])
        )
        for index, rev in enumerate(sorted(rng.sample(revs, num_revisions))):
            for name in rng.sample(list(fields), rng.choice([0, 1, 2, 5])):
                state[name] = rng.choice(fields[name])
            revtype = rng.choice([min(index, 1)] * 12 + [0, 1, 2, 2, 7, None])
            values = {} if revtype == 2 and rng.random() < 0.7 else state
            row = {"identifier": identifier, "rev": rev, "revtype": revtype, **values}
            rows += [row] * rng.choice([1] * 8 + [2, 3])
    rng.shuffle(rows)
    return rows


def _generate_history_lines(rng: random.Random) -> Rows:
    ids = [
        "1",
        "2",
        "-3",
        "007",
        "",
        "1.5",
        " 4",
        "9223372036854775807",
        "9223372036854775808",
    ]
    timestamps = [
        "2024-02-29 23:59:59",
        "2023-03-12 02:30:00",
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "",
    ]
    pools = {
        **dict.fromkeys(["IDENTIFIER", "cpid", "cpeid", "REV", "rev"], ids),
        **dict.fromkeys(["time", "revtstmp"], timestamps),
        **dict.fromkeys(["User", "NOTES", 'Kit "no.", `old`', ""], EDGE_CASE_TEXTS),
        **dict.fromkeys(
            ["QUANTITY", "QUANTITY_MOD"], ["0", "-1", "2.50", "", "1.", "1\n"]
        ),
    }
    corruptions = [
        lambda line: line + ",x",
        lambda line: line + '"',
        lambda line: 'a"b' + line,
        lambda line: line + "\n",
    ]
    rows = []
    for file_id in range(60):
        header = [name for name in pools if file_id == 0 or rng.random() < 0.92]
        rng.shuffle(header)
        choices = [pools[name][: rng.randint(1, len(pools[name]))] for name in header]
        num_rows = 150 if file_id == 0 else rng.choice([0, 1, 2, 5, 8])
        lines = [
            _format_csv_line(header),
            *(
                _format_csv_line([rng.choice(pool) for pool in choices])
                for _ in range(num_rows)
            ),
        ]
        if file_id % 7 == 1:
            lines[-1] = rng.choice(corruptions)(lines[-1])
        if file_id % 19 == 2:
            lines[0] = _format_csv_line([*header, header[0]])
        numbered = list(enumerate(lines))[file_id % 17 == 3 :]
        rows += tuples_to_rows(
            "file_id line_no line_text",
            *((file_id, 2 * index, line) for index, line in numbered),
        )
    return rows


def _format_csv_line(fields: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _generate_orders(rng: random.Random) -> Rows:
    prices = [
        None,
        float("nan"),
        float("inf"),
        float("-inf"),
        0.0,
        -0.0,
        1.001,
        1.002,
        2.675,
        -0.125,
        1e7,
        1e15,
    ]
    dates = [
        None,
        datetime(2020, 1, 1),
        datetime(2020, 1, 1, 0, 0, 0, 500),
        datetime(2023, 3, 12, 2, 30),
    ]
    pools = (
        [1, 1, 1, 2, 3, 4, 5, None],
        ["F", "O", "", None],
        prices,
        dates,
        EDGE_CASE_TEXTS,
    )
    return tuples_to_rows(
        "o_orderkey o_custkey o_orderstatus o_totalprice o_orderdate o_orderpriority",
        *((key, *map(rng.choice, pools)) for key in range(200)),
    )
