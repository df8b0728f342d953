"""Approximate nearest neighbour search with multiprobe p-stable LSH (see ``pstable``).

The index is sharded by bucket, and a query is routed only to the shards of its buckets. A candidate's exact distance
is computed only in the first table that finds it. Each shard returns just its local top k per query and the results
are merged, so the full set of pairs is never shuffled. Queries with identical vectors share one search, so the cost of
a large group of duplicates is linear.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_distinct,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    xxhash64,
)

from revtrail.llm.arrays import Ragged, concat_ranges, run_starts
from revtrail.llm.execution import BATCH_BYTES, Columns, map_batches, materialize
from revtrail.llm.pstable import (
    WIDTH_STEP,
    HashFamily,
    IndexParams,
    bucket_costs,
    tune_index_params,
    perturbation_costs,
)
from revtrail.llm.shards import assign_cells, search_shards
from revtrail.llm.vectors import is_finite, max_abs_component
from revtrail.operators.combine import get_top_n_per_group, union_by_name

ENTRIES_PER_SHARD = 20_000
PROBES_PER_SLICE = 2_000

# Slot width increases to try, in steps of WIDTH_STEP, if the sampled hash functions miss the target recall.
EXTRA_WIDTH_STEPS = (0, *(2**power for power in range(12)))

_NEAREST_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchConfig:
    """Search targets and limits for index tuning.

    Attributes:
        neighbours: Number of neighbours to return per query.
        recall: Target fraction of true neighbours to find. The index is tuned to reach it at the lowest cost.
        max_tables: Maximum number of hash tables. Every vector is stored once in each.
        probes: Number of buckets probed per query, divided among the tables during tuning.
        fit_queries: Maximum number of queries sampled to measure recall against all vectors.
        fit_vectors: Maximum number of vectors sampled to estimate the candidate count.
        seed: Random seed for the hash functions.
    """

    neighbours: int = 10
    recall: float = 0.95
    max_tables: int = 8
    probes: int = 512
    fit_queries: int = 128
    fit_vectors: int = 2_048
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    config: SearchConfig = SearchConfig(),
    with_effort: bool = False,
) -> DataFrame:
    """Find each query's nearest vectors, as ``query_id``, 1-based ``rank``, ``vec_id`` and Euclidean ``score``.

    Both inputs have a ``vec_id`` and an ``embedding``, and other columns are ignored. A query is not its own
    neighbour, and ties go to the smaller ``vec_id``. A query whose buckets contain too few vectors falls back to brute
    force, so every query gets the requested number of neighbours if that many exist. ``with_effort`` adds the number
    of distance computations as ``n_measured``.

    Vectors of different dimensions are not comparable, so each dimension is searched separately. A row is skipped if
    its id or vector is null, or if the vector is zero or has a null or non-finite component. Duplicate rows count once,
    and if several vectors share an id, the nearest is used. Empty input returns no rows.
    """
    # Keep float32 vectors as they are and upcast inside the tasks, which halves the shuffle size.
    is_float32 = {dict(df.dtypes)["embedding"] for df in (vectors, queries)} == {
        "array<float>"
    }
    vectors, queries = (
        _filter_valid_vectors(df, "array<float>" if is_float32 else "array<double>")
        for df in (vectors, queries)
    )
    queries, length = materialize(queries.distinct()), size("vector")
    lengths = sorted(row[0] for row in queries.select(length).distinct().collect()) or [
        1
    ]
    results = union_by_name(
        _search_neighbours(
            vectors.where(length == n), queries.where(length == n), n, config
        )
        for n in lengths
    )
    nearest = _rank_candidates(
        results.where(col("vec_id") != col("query_id")), config.neighbours
    )
    return nearest if with_effort else nearest.drop("n_measured")


def fit_family(
    vectors: DataFrame, queries: DataFrame, dimensions: int, config: SearchConfig
) -> HashFamily:
    """Fit the lowest-cost hash family that reaches the target recall, both in expectation and on a query sample.

    The sample's ground truth comes from one pass over all vectors, so the buckets shrink as the data gets denser.
    """

    def take_sample(
        rows: DataFrame, count: int, seed: int
    ) -> tuple[np.ndarray, np.ndarray]:
        sample = (
            rows.orderBy(xxhash64(lit(seed), "id", "vector")).limit(count).toArrow()
        )
        return sample["id"].to_numpy(), _to_matrix(
            sample["vector"].combine_chunks(), dimensions
        )

    (query_ids, points), (_, sample_vectors) = take_sample(
        queries, config.fit_queries, 0
    ), take_sample(vectors, config.fit_vectors, 1)

    def search_exact(ids: pa.Array, batch: pa.Array) -> Columns:
        ids, matrix = ids.to_numpy(), _to_matrix(batch, dimensions)
        nearest = _nearest_candidates(
            points,
            ids,
            matrix,
            (np.flatnonzero(ids != query_id) for query_id in query_ids),
            config.neighbours,
        )
        return {**nearest, "vector": batch.take(nearest["row"])}

    candidates = map_batches(
        vectors, search_exact, f"{_NEAREST_SCHEMA}, vector array<double>"
    )
    truth = get_top_n_per_group(
        candidates,
        ["query_id"],
        [col("score"), col("vec_id")],
        config.neighbours,
        "rank",
    ).toArrow()
    query_indices = truth["query_id"].to_numpy()
    neighbours = _to_matrix(truth["vector"].combine_chunks(), dimensions)
    sample_rows = np.arange(len(sample_vectors))
    distances = truth["score"].to_numpy(), np.ravel(
        [_distances(sample_vectors, sample_rows, point) for point in points]
    )
    params = tune_index_params(
        *distances, queries.count(), config.recall, config.max_tables, config.probes
    )
    for steps in EXTRA_WIDTH_STEPS:
        family = HashFamily.draw(
            replace(params, width=params.width * WIDTH_STEP**steps),
            dimensions,
            config.seed,
        )
        is_hit = (
            family.probe_order(points)[0][query_indices]
            == family.buckets(neighbours)[..., None]
        )
        if is_hit.any(axis=(1, 2)).sum() >= config.recall * len(query_indices):
            break
    return family


def _filter_valid_vectors(rows: DataFrame, vector_type: str) -> DataFrame:
    typed = rows.select(
        col("vec_id").cast("long"), col("embedding").cast(vector_type)
    ).toDF("id", "vector")
    return typed.where(
        col("id").isNotNull() & is_finite("vector") & (max_abs_component("vector") > 0)
    )


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return (
        Ragged.from_lists(vectors)
        .values.astype(np.float64, copy=False)
        .reshape(-1, dimensions)
    )


def _search_neighbours(
    vectors: DataFrame, queries: DataFrame, dimensions: int, config: SearchConfig
) -> DataFrame:
    """Search vectors of a single dimension. Return one extra neighbour per query, since a query may match itself."""
    unique_queries = queries.groupBy("vector").agg(F.min("id").alias("id"))
    count = config.neighbours + 1
    points = materialize(
        unique_queries.withColumn("point", monotonically_increasing_id())
    )
    family = fit_family(vectors, points, dimensions, config)
    points = points.select(col("point").alias("id"), "vector")
    hits = materialize(_probe_shards(vectors, points, family, count))

    hit_counts = hits.groupBy(col("query_id").alias("id")).agg(
        count_distinct("vec_id").alias("found")
    )
    fallback_queries = materialize(
        points.join(hit_counts.where(col("found") >= count), "id", "left_anti")
    )
    if not fallback_queries.isEmpty():
        # Fall back to brute force: an infinite slot width puts every vector in one bucket.
        brute_force_family = HashFamily.draw(
            IndexParams(tables=1, functions=1, probes=1, width=np.inf), dimensions
        )
        hits = hits.union(
            materialize(
                _probe_shards(vectors, fallback_queries, brute_force_family, count)
            )
        )
    costs = hits.groupBy("query_id").agg(F.sum("n_measured").alias("n_measured"))
    nearest = (
        _rank_candidates(hits, count)
        .drop("n_measured")
        .join(costs, "query_id")
        .withColumnRenamed("query_id", "id")
    )
    return (
        queries.toDF("query_id", "vector")
        .join(points, "vector")
        .drop("vector")
        .join(nearest, "id")
    )


def _probe_shards(
    vectors: DataFrame, queries: DataFrame, family: HashFamily, count: int
) -> DataFrame:
    """Return each query's nearest candidates per probed shard, with ``n_measured`` set on the first from each shard."""
    dimensions = len(family.directions)

    def hash_vectors(ids: pa.Array, batch: pa.Array) -> Columns:
        return {
            "id": ids,
            "vector": batch,
            "keys": list(family.buckets(_to_matrix(batch, dimensions))),
        }

    def hash_queries(ids: pa.Array, batch: pa.Array) -> Columns:
        keys, cost_limits = family.probe_order(_to_matrix(batch, dimensions))
        return {
            "id": ids,
            "vector": batch,
            "keys": list(keys.reshape(len(ids), -1)),
            "reach": list(cost_limits),
        }

    schema = f"id long, vector {dict(vectors.dtypes)['vector']}, keys array<long>"
    hashed_vectors = materialize(map_batches(vectors, hash_vectors, schema))
    query_bytes = (
        BATCH_BYTES
        * dimensions
        // (dimensions + family.shape.tables * family.shape.probes)
    )
    hashed_queries = materialize(
        map_batches(queries, hash_queries, f"{schema}, reach array<long>", query_bytes)
    )
    entries = hashed_vectors.select(
        "id", "vector", posexplode("keys").alias("table", "key")
    )
    probes = hashed_queries.select("id", explode("keys").alias("key"))
    entries, probes = assign_cells(entries, probes, ENTRIES_PER_SHARD, PROBES_PER_SLICE)
    shard_queries = (
        probes.groupBy("id", "shard")
        .agg(collect_list("cell").alias("cells"))
        .join(hashed_queries.drop("keys"), "id")
    )
    # Use empty arrays because Spark is slow to transfer a column of null arrays to Python.
    entries = entries.drop("key").withColumns(
        dict.fromkeys(["cells", "reach"], array().cast("array<long>"))
    )
    build_index = partial(_build_shard, family, count)
    return search_shards(
        entries, shard_queries, build_index, f"{_NEAREST_SCHEMA}, n_measured long"
    )


def _build_shard(
    family: HashFamily, count: int, entries: pa.RecordBatch
) -> Callable[[pa.RecordBatch], Columns]:
    entries, dimensions = entries.sort_by("cell"), len(family.directions)
    cells, ids, tables = (entries[name].to_numpy() for name in ("cell", "id", "table"))
    matrix = _to_matrix(entries["vector"], dimensions)
    slots_by_table = family.locate(matrix)[0].swapaxes(0, 1).copy()

    def find_candidates(
        query_cells: np.ndarray,
        query_slots: np.ndarray,
        slot_offsets: np.ndarray,
        limits: np.ndarray,
    ) -> np.ndarray:
        """Return the rows in a query's cells, excluding those it finds in an earlier table on any shard."""
        starts = np.searchsorted(cells, query_cells)
        costs = perturbation_costs(slot_offsets)
        candidates = []
        rows = concat_ranges(
            starts, np.searchsorted(cells, query_cells, "right") - starts
        )
        for table, slots in enumerate(slots_by_table):
            in_table = tables[rows] == table
            candidates.append(rows[in_table])
            rows = rows[~in_table]
            rows = rows[
                bucket_costs(
                    costs[table], slots.take(rows, axis=0) - query_slots[table]
                )
                >= limits[table]
            ]
        return np.concatenate(candidates)

    def search_batch(queries: pa.RecordBatch) -> Columns:
        points = _to_matrix(queries["vector"], dimensions)
        query_cells = Ragged.from_lists(queries["cells"])
        cost_limits = Ragged.from_lists(queries["reach"])
        nearest = _nearest_candidates(
            points,
            ids,
            matrix,
            map(find_candidates, query_cells, *family.locate(points), cost_limits),
            count,
        )
        return {**nearest, "query_id": queries["id"].take(nearest["query_id"])}

    return search_batch


def _nearest_candidates(
    points: np.ndarray,
    ids: np.ndarray,
    matrix: np.ndarray,
    candidates: Iterable[np.ndarray],
    count: int,
) -> dict[str, np.ndarray]:
    """Return the ``count`` nearest ids among each query's candidates, with their ``row``. Query ids are 0-based."""
    query_indices, nearest, distances, n_measured = [], [], [], []
    for query_index, (point, rows) in enumerate(zip(points, candidates)):
        scores = _distances(matrix, rows, point)
        top_k = _top_k_distinct_indices(scores, ids[rows], count)
        query_indices += [query_index] * len(top_k)
        nearest += rows[top_k].tolist()
        distances += scores[top_k].tolist()
        n_measured.append(len(rows))
    query_indices, nearest, n_measured = (
        np.array(values, np.int64) for values in (query_indices, nearest, n_measured)
    )
    return {
        "query_id": query_indices,
        "row": nearest,
        "vec_id": ids[nearest],
        "score": np.array(distances, np.float64),
        "n_measured": n_measured[query_indices] * run_starts(query_indices),
    }


def _distances(matrix: np.ndarray, rows: np.ndarray, point: np.ndarray) -> np.ndarray:
    differences = matrix.take(rows, axis=0)
    differences -= point
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


def _top_k_distinct_indices(
    scores: np.ndarray, ids: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of the first ``count`` distinct ids by score and id. Only duplicate ids force a full sort."""
    indices = np.arange(len(scores))
    if len(scores) > count:
        top_indices = np.flatnonzero(scores <= np.partition(scores, count)[count])
        indices = top_indices if len(np.unique(ids[top_indices])) >= count else indices
    order = indices[np.lexsort([ids[indices], scores[indices]])]
    return order[np.sort(np.unique(ids[order], return_index=True)[1])[:count]]


def _rank_candidates(candidates: DataFrame, count: int) -> DataFrame:
    aggregations = F.min("score").alias("score"), F.sum("n_measured").alias(
        "n_measured"
    )
    merged = candidates.groupBy("query_id", "vec_id").agg(*aggregations)
    nearest = get_top_n_per_group(
        merged, ["query_id"], [col("score"), col("vec_id")], count, "rank"
    )
    return nearest.select("query_id", "rank", "vec_id", "score", "n_measured")
