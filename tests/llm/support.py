"""Synthetic data and shared helpers for the corpus tests."""

import random
import re
from collections.abc import Iterable, Mapping
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_sample_folder

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Straße İstanbul é é 😀 世界",
    "a\x00b \x1c",
    "y" * 70_000,
]
EDGE_CASE_VECTORS = [
    None,
    [1.0, None],
    [float("nan"), 1.0],
    [1.0, float("inf")],
    [float("-inf")],
]

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "key",
    "row",
    "size",
    "count",
    "spans",
    "shard",
    "class",
    "pool",
    "_result",
    "a.b",
)


def generate_random_words(seed: int, count: int) -> list[str]:
    """Generate random words. Lists from different seeds have almost no overlap."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 11)))
        for _ in range(count)
    ]


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text into tokens on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus extra columns with conflicting names."""
    arrow_table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    )
    return with_clashing_columns(spark.createDataFrame(arrow_table).repartition(3))


def create_labelled_vectors_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, list | None, int | None]]
) -> DataFrame:
    """Create a DataFrame of ``vec_id``, ``embedding`` and ``label``, plus extra columns with conflicting names."""
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def read_sample_rows(table_name: str, scale: str = "sf0.001") -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(
        Path(get_sample_folder(scale)) / f"{table_name}.parquet"
    ).to_pylist()


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_similarity_components(
    sets: Mapping[int, set], threshold_percent: int
) -> dict[int, int]:
    """Find connected components, linking non-empty sets with Jaccard similarity of at least ``threshold_percent``."""
    pairs = combinations([key for key, members in sets.items() if members], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= threshold_percent * len(sets[a] | sets[b])
    ]
    return reference_connected_components(sets, edges)


def generate_near_duplicates(seed: int, count: int) -> list[str]:
    """Generate texts by replacing a few words of an earlier text, so many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    replacement_words = iter(generate_random_words(seed + 1, 8 * count))
    texts = [generate_random_words(seed, 120)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for index in rng.sample(range(len(words)), rng.randint(0, 5)):
            words[index] = next(replacement_words)
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]
