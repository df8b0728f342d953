"""SHA-256 hash chains over the ordered rows of each group."""

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    lit,
    octet_length,
    when,
)

from revtrail.functions.columns import column, columns
from revtrail.functions.values import as_text
from revtrail.operators.timeline import Timeline, running_count
from revtrail.sources.workspace import StagedParts, stage

LINKS_PER_PASS = 5_000_000


def encode_row(df: DataFrame) -> Column:
    """Serialize a row unambiguously as ``|``-delimited values, each prefixed with its byte length. Null is ``-``."""
    parts = []
    for field in df.schema:
        text = as_text(column(field.name), field.dataType)
        parts.append(
            coalesce(
                concat(octet_length(text).cast("string"), lit(":"), text), lit("-")
            )
        )
    return concat_ws("|", *parts)


def build_hash_chain(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    links_per_pass: int = LINKS_PER_PASS,
) -> DataFrame:
    """Return ``key``, ``order_by``, ``link_no`` and the chained ``digest`` of each distinct row. Keys must not be null.

    Each digest hashes the previous digest, ``|`` and the encoded row, so a chain must be hashed sequentially.
    Encoding, sorting and numbering run in parallel. Hashing then processes ``links_per_pass`` links of every chain per
    pass, seeded with the staged digests of the previous pass. This bounds how much of a chain any task handles, and
    losing an executor only requires recomputing its share of one pass.
    """
    id_cols = columns([key, *order_by])
    encoded = df.select(*id_cols, encode_row(df).alias("encoding"))
    numbered = Timeline.of(df, [key], order_by).with_running(
        encoded, {"link_no": running_count()}
    )
    links = stage(
        numbered.withColumn("pass_no", floor((col("link_no") - 1) / links_per_pass)),
        "pass_no",
    )
    last_pass = links.agg(F.max("pass_no")).first()[0] or 0

    chain = StagedParts()
    first_links = links.where(col("pass_no") == 0).withColumn(
        "seed", when(col("link_no") == 1, "")
    )
    hashed = chain.add(_with_digests(first_links, key))
    for pass_no in range(1, last_pass + 1):
        last_links = hashed.where(col("link_no") == pass_no * links_per_pass)
        seeds = last_links.select(
            column(key),
            (col("link_no") + 1).alias("link_no"),
            col("digest").alias("seed"),
        )
        next_links = links.where(col("pass_no") == pass_no).join(
            seeds, [key, "link_no"], "left"
        )
        hashed = chain.add(_with_digests(next_links, key))
    return chain.read().select(*id_cols, "link_no", "digest")


def _with_digests(links: DataFrame, key: str) -> DataFrame:
    """Hash segments of consecutive links. The first link of each segment must hold the previous digest in ``seed``."""
    keep_cols = [
        name for name in links.columns if name not in ("encoding", "seed", "pass_no")
    ]

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = ""
        for batch in batches:
            digests = []
            for seed, encoding in zip(
                batch["seed"].to_pylist(), batch["encoding"].to_pylist()
            ):
                digest = hashlib.sha256(
                    f"{digest if seed is None else seed}|{encoding}".encode()
                ).hexdigest()
                digests.append(digest)
            yield batch.select(keep_cols).append_column(
                "digest", pa.array(digests, pa.string())
            )

    sorted_links = links.repartition(column(key)).sortWithinPartitions(
        column(key), "link_no"
    )
    return sorted_links.mapInArrow(
        hash_batches,
        links.select(*columns(keep_cols), col("seed").alias("digest")).schema,
    )
