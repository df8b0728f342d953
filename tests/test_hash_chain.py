"""Test hash chain construction and tamper detection."""

from hashlib import sha256

from revtrail.jobs.integrity import audit_hash_chain
from revtrail.operators.hash_chain import build_hash_chain
from revtrail.sources.tables import open_tables
from revtrail.specifications import get_specification
from tests.support import assert_matches_sql, to_multiset

SCHEMA = "key int, at int, text string"


def test_digest_hashes_previous_digest_and_row_bytes(spark):
    df = spark.createDataFrame(
        [(7, 2, None), (7, 1, "é|"), (7, 3, ""), (7, 1, "é|")], SCHEMA
    )
    digests = [""]
    for encoded_row in ("1:7|1:1|3:é|", "1:7|1:2|-", "1:7|1:3|0:"):
        digests.append(sha256(f"{digests[-1]}|{encoded_row}".encode()).hexdigest())
    assert sorted(to_multiset(build_hash_chain(df, "key", ["at"]))) == [
        (7, link_no, link_no, digests[link_no]) for link_no in (1, 2, 3)
    ]


def test_modifying_row_changes_its_digest_and_later_digests_in_group(spark):
    rows = [(key, position, "same") for key in (1, 2) for position in range(4)]
    modified_rows = [(1, 2, "other") if row[:2] == (1, 2) else row for row in rows]
    original, tampered = (
        to_multiset(
            build_hash_chain(spark.createDataFrame(data, SCHEMA), "key", ["at"])
        )
        for data in (rows, modified_rows)
    )
    assert sorted(link[:2] for link in tampered - original) == [(1, 2), (1, 3)]


def test_long_chain_continues_across_passes(strained_spark, odd_folder):
    chain_df = build_hash_chain(
        open_tables(strained_spark, odd_folder)["event_aud"],
        "identifier",
        ["rev"],
        links_per_pass=40,
    )
    assert_matches_sql(chain_df, odd_folder, get_specification("audit_hash_chain"))


def test_seal_verification_flags_modified_and_deleted_but_not_appended_snapshots(
    spark, tmp_path
):
    def run_hash_chain_job(rows, **options):
        audit_df = spark.createDataFrame(rows, "identifier int, rev int, label string")
        audit_hash_chain(spark, {"event_aud": audit_df}, tmp_path, **options)

    run_hash_chain_job(
        [(event_id, rev, "same") for event_id in (1, 2, 3, 4) for rev in (1, 2)]
    )
    later_rows = [
        (1, 1, "same"),
        (1, 2, "same"),
        (1, 3, "new"),
        (2, 1, "altered"),
        (2, 2, "same"),
        (3, 2, "same"),
    ]
    run_hash_chain_job(
        later_rows, earlier_seals=str(tmp_path / "audit_hash_chain/seals")
    )
    broken_seals_df = spark.read.parquet(
        str(tmp_path / "audit_hash_chain/broken_seals")
    )
    assert sorted(to_multiset(broken_seals_df, "identifier")) == [(2,), (3,), (4,)]
