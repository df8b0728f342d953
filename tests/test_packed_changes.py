"""Test that report changes round-trip when serialized to one string per edit for sorting."""

from pyspark.sql.functions import col

from revtrail.model import PROTOCOL
from revtrail.plans import comparisons, reports
from revtrail.plans.histories import History


def test_arbitrary_values_and_field_names_round_trip_through_sort(spark):
    # Synthetic values covering delimiters, text that resembles escape sequences, and invalid UTF-8.
    texts = [
        b"a\x1eb",
        b"a\x1f",
        b"\x1b41",
        None,
        b" a\x1b",
        b"\xff\xfe",
        b"\tb",
        "é,\n".encode(),
        b"\x1f\x1e",
        b"41",
    ]
    blobs = [b"", None] * 5
    snapshots = [
        (1, rev, text, blob, None, None)
        for rev, (text, blob) in enumerate(zip(texts, blobs))
    ]
    unchanged_snapshot = (1, len(snapshots), *snapshots[-1][2:])
    schema = "identifier long, rev long, text binary, blob binary, user_name string, revtstmp timestamp_ntz"
    df = spark.createDataFrame([*snapshots, unchanged_snapshot], schema).withColumn(
        "text", col("text").cast("string")
    )
    history = History(
        PROTOCOL, df, {name: name for name in df.columns} | {"text": "a\x1f\x1eb"}, df
    )
    report = reports.protocol_report(comparisons.compare_protocols(history).staged())
    assert dict(report.edits.dtypes)[comparisons.CHANGES] == "string"

    value_columns = (col(name).cast("binary") for name in ("old_value", "new_value"))
    assert [
        tuple(row)
        for row in report.sorted_rows()
        .select("rev", "column_name", *value_columns)
        .collect()
    ] == [
        (rev, name, input_values[rev - 1], input_values[rev])
        for rev in range(1, len(snapshots))
        for name, input_values in (("a\x1f\x1eb", texts), ("blob", blobs))
    ]
