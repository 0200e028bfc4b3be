"""Approximate nearest neighbours by inner product, with a permutation index (Chávez et al. 2008; Amato et al. 2014).

Each vector is represented by an ordered list of its nearest pivots and stored under each of them in an inverted index.
Similar vectors have similar pivot permutations, so a query reads only the posting lists of its own pivots, ranks
candidates by Spearman's footrule distance, and reranks the top candidates using the original vectors.

The index is range-partitioned by first pivot into equal-sized shards, so a hot pivot spans several shards. Queries are
routed to the shards of their nearest pivots and processed in blocks. The number of pivots to probe and the fraction to
rerank depend on how clustered the vectors are, so ``calibrate`` tunes them against a brute-force search.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartermill.llm import ragged
from quartermill.llm.columns import make_batch_udf, column, with_struct_fields
from quartermill.llm.skew import lookup, sample_by_hash
from quartermill.sources.scratch import materialize

# A sampled pivot is dropped as redundant if its cosine similarity to an earlier one exceeds this threshold.
_REDUNDANT_COSINE = 0.98

_VECTORS_PER_BATCH = 1024
_RESULT_SCHEMA = "query_id long, id long, score double"


@dataclass(frozen=True)
class Pivots:
    directions: np.ndarray  # one unit vector per row
    prefix: int  # number of nearest pivots used to represent a vector

    def nearest(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return the indices of each vector's ``count`` nearest pivots, nearest first."""
        distances = -vectors @ self.directions.T
        indices = np.argpartition(distances, count - 1)[:, :count]
        return np.take_along_axis(
            indices, np.argsort(np.take_along_axis(distances, indices, 1)), 1
        ).astype(np.int16)


@dataclass(frozen=True)
class PermutationIndex:
    entries: DataFrame  # id, vector, permutation, shard
    pivots: Pivots
    cell_offsets: np.ndarray  # exclusive prefix sum of vector counts by first pivot
    shard_rows: int


@dataclass(frozen=True)
class SearchParams:
    """Number of nearest pivots to probe per query (``reach``) and fraction of each shard to rerank (``share``).

    The search is exact when all pivots are probed and ``share`` is 1.
    """

    reach: int
    share: float


def build_index(
    vectors: DataFrame,
    max_pivots: int = 2048,
    prefix: int = 96,
    max_shard_rows: int = 16_384,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> PermutationIndex:
    """Index all valid vectors. Only the pivots are sampled: at most ``max_pivots`` vectors, selected by id hash.

    Rows are skipped if the id is null, or if the vector is null, is zero, has a null or non-finite component or differs
    from the most common length. Duplicate ids are resolved by keeping the smallest vector.
    """
    valid_vectors = _filter_valid_vectors(vectors, id_col, vector_col)
    dimensions = (
        valid_vectors.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 1
    )
    valid_vectors = _deduplicate_by_id(valid_vectors, dimensions)
    pivots = _choose_pivots(
        _sample(valid_vectors, max_pivots, "pivots")["vector"], dimensions, prefix
    )

    def compute_permutations(batch: pa.Array) -> list[pa.Array]:
        return [
            ragged.matrix_as_lists(
                pivots.nearest(ragged.matrix_from_lists(batch), pivots.prefix)
            )
        ]

    permutation_udf = make_batch_udf(
        compute_permutations,
        "permutation array<short>",
        _VECTORS_PER_BATCH * dimensions,
    )
    entries = materialize(
        with_struct_fields(valid_vectors, permutation_udf("vector")),
        "permutation-index",
    )

    cell = F.col("permutation")[0]
    cell_sizes = np.zeros(len(pivots.directions), np.int64)
    for cell_id, size in entries.groupBy(cell).count().collect():
        cell_sizes[cell_id] = size
    offsets = ragged.lengths_to_offsets(cell_sizes)
    total_rows = max(int(cell_sizes.sum()), 1)
    shard_rows = math.ceil(total_rows / math.ceil(total_rows / max_shard_rows))
    bounds = F.from_json(F.lit(str(offsets.tolist())), "array<long>")
    slot = bounds[cell] + F.pmod(F.xxhash64("id"), bounds[cell + 1] - bounds[cell])
    return PermutationIndex(
        entries.withColumn("shard", F.floor(slot / shard_rows)),
        pivots,
        offsets,
        shard_rows,
    )


def calibrate(
    index: PermutationIndex, k: int, recall: float = 0.96, max_queries: int = 200
) -> SearchParams:
    """Find the cheapest search parameters that reach the target recall@k on a sample of the indexed vectors."""
    sample = _sample(index.entries, max_queries, "probes")
    pivots = index.pivots
    if len(sample) < 2:
        return SearchParams(len(pivots.directions), 1.0)
    query_ids = sample["id"].to_numpy()
    queries = ragged.matrix_from_lists(sample["vector"])
    permutations = pivots.nearest(queries, len(pivots.directions))

    def calibrate_shard(entries: pa.Table) -> pa.Table:
        shard, results = _Shard(entries, pivots), []
        for query_id, query, permutation in zip(query_ids, queries, permutations):
            top_k, scores = shard.rerank(
                np.flatnonzero(shard.ids != query_id), query, k
            )
            distances = shard.footrule(permutation[: pivots.prefix])
            rerank_fraction = (
                (distances < distances[top_k, None]).sum(axis=1) + 1
            ) / len(distances)
            n_probes = np.argsort(permutation)[shard.cells[top_k]] + 1
            results.append(
                (
                    np.full(len(top_k), query_id),
                    shard.ids[top_k],
                    scores,
                    n_probes,
                    rerank_fraction,
                )
            )
        return pa.table(
            list(map(np.concatenate, zip(*results))),
            ["query_id", "id", "score", "reach", "share"],
        )

    per_shard = index.entries.groupBy("shard").applyInArrow(
        calibrate_shard, f"{_RESULT_SCHEMA}, reach long, share double"
    )
    ground_truth = _top_k_per_query(per_shard, k).toArrow()
    n_probes, rerank_fraction = (
        np.quantile(ground_truth[name], (1 + recall) / 2, method="higher")
        for name in ("reach", "share")
    )
    return SearchParams(int(n_probes), float(rerank_fraction))


def search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    params: SearchParams | None = None,
    block_rows: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours as ``query_id``, 1-based ``rank``, id and ``score``.

    The score is the exact inner product in double precision, with ties broken by the smaller id. A query never matches
    its own id, and returns all other vectors if there are fewer than ``k``. Queries are filtered and deduplicated like
    the indexed vectors. If ``params`` is omitted, ``calibrate`` is run first.
    """
    params, pivots = params or calibrate(index, k), index.pivots
    valid_queries = _deduplicate_by_id(
        _filter_valid_vectors(queries, id_col, vector_col), pivots.directions.shape[1]
    )
    routed_queries = materialize(
        with_struct_fields(valid_queries, _route_query(index, params.reach)),
        "routed-queries",
    )
    routed_queries = routed_queries.withColumn("shard", F.explode("shards")).drop(
        "shards"
    )
    block_counts = routed_queries.groupBy("shard").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    query_blocks = lookup(routed_queries, block_counts, ["shard"]).withColumn(
        "block", F.pmod(F.xxhash64("id"), "blocks")
    )
    block_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    replicated_entries = lookup(index.entries, block_counts, ["shard"]).withColumn(
        "block", block_ids
    )

    def search_block(block: pa.Table, entries: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(block) and len(entries):
            shard = _Shard(entries, pivots)
            cutoff_index = (
                min(max(math.ceil(params.share * len(entries)), k + 1), len(entries))
                - 1
            )
            vectors, permutations = (
                ragged.matrix_from_lists(block[name])
                for name in ("vector", "permutation")
            )
            for query_id, vector, permutation in zip(
                block["id"].to_numpy(), vectors, permutations
            ):
                distances = shard.footrule(permutation)
                is_candidate = (
                    distances <= np.partition(distances, cutoff_index)[cutoff_index]
                ) & (shard.ids != query_id)
                top_k, scores = shard.rerank(np.flatnonzero(is_candidate), vector, k)
                results.append(
                    (np.full(len(top_k), query_id), shard.ids[top_k], scores)
                )
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "id", "score"]
        )

    cogrouped = query_blocks.groupBy("shard", "block").cogroup(
        replicated_entries.groupBy("shard", "block")
    )
    neighbours = _top_k_per_query(
        cogrouped.applyInArrow(search_block, _RESULT_SCHEMA), k
    )
    return neighbours.select("query_id", "rank", F.col("id").alias(id_col), "score")


class _Shard:
    """A shard's vectors and inverted index, mapping each pivot to the members that list it and its position in each."""

    def __init__(self, entries: pa.Table, pivots: Pivots):
        permutations = ragged.matrix_from_lists(entries["permutation"])
        self.ids = entries["id"].to_numpy()
        self.vectors = ragged.matrix_from_lists(entries["vector"])
        self.cells = permutations[:, 0]
        self.prefix = pivots.prefix
        postings = np.argsort(permutations.ravel(), kind="stable").astype(np.int32)
        self.members, self.positions = np.divmod(postings, self.prefix)
        self.lengths = np.bincount(
            permutations.ravel(), minlength=len(pivots.directions)
        )
        self.starts = ragged.lengths_to_offsets(self.lengths)

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Compute each member's footrule distance to a permutation, ranking missing pivots just past the prefix.

        Starts from the distance between disjoint lists and subtracts the contribution of each shared pivot.
        """
        lengths = self.lengths[permutation]
        postings = ragged.concat_ranges(self.starts[permutation], lengths)
        max_positions = np.maximum(
            self.positions.take(postings), np.repeat(np.arange(self.prefix), lengths)
        )
        overlap_scores = np.bincount(
            self.members.take(postings), self.prefix - max_positions, len(self.ids)
        )
        return self.prefix * (self.prefix + 1) - 2 * overlap_scores

    def rerank(
        self, candidates: np.ndarray, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` candidates and their scores. Unlike matmul, einsum scores equal vectors identically."""
        scores = np.einsum("ij,j->i", self.vectors.take(candidates, axis=0), query)
        if len(candidates) > k:
            meets_cutoff = ~(scores < np.partition(scores, -k)[-k])
            candidates = candidates[meets_cutoff]
            scores = scores[meets_cutoff]
        top_k = np.lexsort((self.ids[candidates], -scores))[:k]
        return candidates[top_k], scores[top_k]


def _route_query(index: PermutationIndex, n_probes: int) -> Column:
    """Compute a query's permutation and the shards with vectors whose first pivot is among its ``n_probes`` nearest."""
    pivots, offsets = index.pivots, index.cell_offsets
    first_shards = offsets[:-1] // index.shard_rows
    shard_counts = np.where(
        np.diff(offsets) > 0,
        (offsets[1:] - 1) // index.shard_rows - first_shards + 1,
        0,
    )
    n_nearest = min(max(n_probes, pivots.prefix), len(pivots.directions))

    def route_batch(batch: pa.Array) -> tuple[pa.Array, list[np.ndarray]]:
        permutations = pivots.nearest(ragged.matrix_from_lists(batch), n_nearest)
        shards = [
            np.unique(ragged.concat_ranges(first_shards[cells], shard_counts[cells]))
            for cells in permutations[:, :n_probes]
        ]
        return ragged.matrix_as_lists(permutations[:, : pivots.prefix]), shards

    batch_elements = _VECTORS_PER_BATCH * pivots.directions.shape[1]
    return make_batch_udf(
        route_batch, "permutation array<short>, shards array<long>", batch_elements
    )("vector")


def _choose_pivots(sample: pa.ChunkedArray, dimensions: int, prefix: int) -> Pivots:
    vectors = ragged.from_lists(sample)[0].reshape(-1, dimensions)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    directions = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    directions = directions[
        ~np.triu(directions @ directions.T > _REDUNDANT_COSINE, 1).any(axis=0)
    ]
    return Pivots(directions, min(prefix, len(directions)))


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    df = vectors.select(
        column(id_col).cast("long").alias("id"), column(vector_col).alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return df.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _deduplicate_by_id(vectors: DataFrame, dimensions: int) -> DataFrame:
    valid_vectors = vectors.filter(F.size("vector") == dimensions)
    return valid_vectors.groupBy("id").agg(
        F.min("vector").cast("array<double>").alias("vector")
    )


def _sample(df: DataFrame, size: int, salt: str) -> pa.Table:
    return sample_by_hash(
        df.select("id", "vector"), F.xxhash64("id", F.lit(salt)), size
    ).toArrow()


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)
