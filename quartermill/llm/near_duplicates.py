"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

The algorithm covers all candidate pairs without enumerating the pairs in each bucket:

1. Texts with identical shingle sets are deduplicated, so exact copies add no comparisons.
2. Each remaining text is verified against a single candidate, the most frequent leader of its buckets. This resolves
   nearly all near-duplicate groups, regardless of size, in linear time.
3. A bucket that still spans multiple groups may contain an undiscovered edge. Its texts remain candidates only if
   enough of their shingles occur in other groups, which prunes those that only share boilerplate.
4. The remaining candidates are compared exactly in bounded-size tiles, which emit only the edges that merge groups.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartermill.llm import minhash, ragged
from quartermill.llm.columns import (
    column,
    columns_except,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
)
from quartermill.llm.components import connected_components, local_connected_components
from quartermill.llm.minhash import Similarity
from quartermill.llm.skew import lookup, salted_join
from quartermill.sources.scratch import materialize

# Approximate limits on the shingles and texts per block (one side of a tile).
BLOCK_SHINGLES = 1 << 20
BLOCK_TEXTS = 1024

_SHINGLES_PER_PRODUCT = 2048


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the integer id, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in a connected component of near duplicates, and that document is kept. Word
    comparison ignores ASCII case. Texts with no words never match. Rows with a null id never match, have a null
    component and are kept. Rows with the same id count as one document, which can match through any of its texts.
    """
    texts = docs.select(
        column(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")
    )
    sketches = materialize(
        with_struct_fields(
            texts, minhash.compute_sketch(F.col("text"), similarity)
        ).drop("text"),
        "sketches",
    )
    valid_sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    agg_exprs = (
        F.min("id").alias("id"),
        F.max("id").alias("last"),
        F.first("bands").alias("bands"),
    )
    distinct_sets = materialize(
        valid_sketches.groupBy("digest").agg(*agg_exprs), "distinct-sets"
    )
    duplicated_sets = distinct_sets.filter("id < last").selectExpr("digest", "id AS a")
    exact_edges = salted_join(
        valid_sketches.selectExpr("digest", "id AS b"), duplicated_sets, ["digest"]
    ).select("a", "b")

    components = connected_components(
        exact_edges.union(_find_near_duplicate_edges(texts, distinct_sets, similarity))
    )
    component = F.coalesce("component", "id")
    return salted_join(
        sketches.select("id", "n_shingles"), components, ["id"], "left"
    ).select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` keeps, with all their columns, deduplicated by id and text."""
    join_key = temp_column_name("id")
    row_num_col = temp_column_name("place")
    groups = near_duplicate_groups(docs, similarity, id_col, text_col).select(
        column(id_col).alias(join_key), "kept"
    )
    id_counts = groups.dropna().groupBy(join_key, "kept").count()
    affected_ids = materialize(
        id_counts.filter("NOT kept OR count > 1"), "affected-ids"
    )
    keyed_docs = docs.withColumn(join_key, column(id_col).cast("long"))
    result = lookup(keyed_docs, affected_ids.select(join_key), [join_key], "left_anti")
    if not affected_ids.filter("kept").isEmpty():
        dedup_window = Window.partitionBy(join_key, text_or_empty(text_col)).orderBy(
            F.struct("*").cast("string")
        )
        duplicates = lookup(
            keyed_docs, affected_ids.filter("kept").select(join_key), [join_key]
        )
        deduped = (
            duplicates.withColumn(row_num_col, F.row_number().over(dedup_window))
            .filter(F.col(row_num_col) == 1)
            .drop(row_num_col)
        )
        result = result.union(deduped)
    return result.select(*columns_except(docs, []))


def _find_near_duplicate_edges(
    texts: DataFrame, distinct_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return edges between distinct sets that yield the same components as verifying every candidate pair."""
    postings = distinct_sets.select(
        "id", F.col("id").alias("group"), F.explode("bands").alias("key")
    )
    members = materialize(_filter_shared_keys(postings), "bucket-members")
    candidates = lookup(texts, _assign_leaders(members), ["id"]).distinct()
    shingle_sets = candidates.withColumn(
        "shingles", minhash.shingle_set(F.col("text"), similarity)
    ).drop("text")
    shingle_sets = materialize(shingle_sets, "shingle-sets")

    groups = connected_components(_find_leader_edges(shingle_sets, similarity))
    regrouped = members.join(groups, "id", "left").select(
        "id", F.coalesce("component", "id").alias("group"), "key"
    )
    unresolved = materialize(_filter_shared_keys(regrouped), "unsettled-members")
    unresolved_sets = lookup(
        shingle_sets.select("id", "shingles"),
        unresolved.select("id", "group").distinct(),
        ["id"],
    )
    candidate_sets = materialize(
        _prune_by_overlap(materialize(unresolved_sets, "unsettled-sets"), similarity),
        "suspects",
    )
    edges = groups.toDF("a", "b")
    if candidate_sets.isEmpty():
        return edges

    bucket_edges = _filter_shared_keys(
        unresolved.join(candidate_sets, "id", "left_semi")
    ).selectExpr("group AS a", "leader AS b")
    clustered = salted_join(
        candidate_sets,
        connected_components(bucket_edges).toDF("group", "cluster"),
        ["group"],
    )
    return edges.union(_find_blockwise_edges(clustered, similarity))


def _filter_shared_keys(
    postings: DataFrame, join_fn: Callable[..., DataFrame] = lookup
) -> DataFrame:
    """Keep rows whose ``key`` occurs in more than one ``group``, adding the smallest such group as ``leader``."""
    group_bounds = postings.groupBy("key").agg(
        F.min("group").alias("leader"), F.max("group").alias("last")
    )
    return join_fn(
        postings.drop("leader"),
        group_bounds.filter("leader < last").drop("last"),
        ["key"],
    )


def _assign_leaders(members: DataFrame) -> DataFrame:
    """Return each member's most frequent ``leader`` other than itself, if any, and whether it ``leads`` a bucket."""
    other_leader = F.nullif(F.col("leader"), F.col("id"))
    leader = F.mode(other_leader, deterministic=True).alias("leader")
    is_leader = F.bool_or(other_leader.isNull()).alias("leads")
    return members.groupBy("id").agg(leader, is_leader)


def _find_leader_edges(shingle_sets: DataFrame, similarity: Similarity) -> DataFrame:
    leaders = shingle_sets.filter("leads").selectExpr(
        "id AS leader", "shingles AS leading"
    )
    pairs = salted_join(shingle_sets.dropna(subset="leader"), leaders, ["leader"])
    overlap = F.size(F.array_intersect("shingles", "leading")).cast("long")
    sizes = with_struct_fields(
        pairs,
        F.struct(
            overlap.alias("shared"),
            (F.size("shingles") + F.size("leading")).alias("both"),
        ),
    )
    matches = sizes.filter(
        similarity.holds(F.col("shared"), F.col("both") - F.col("shared"))
    )
    return matches.selectExpr("id AS a", "leader AS b")


def _prune_by_overlap(shingle_sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Keep sets that share enough shingles with all other groups combined to possibly have a near duplicate in one."""
    with_sizes = shingle_sets.withColumn("size", F.size("shingles").cast("long"))
    postings = with_sizes.select(
        "id", "group", "size", F.explode("shingles").alias("key")
    )
    overlaps = _filter_shared_keys(postings, salted_join).groupBy("id", "size").count()
    return lookup(
        shingle_sets,
        overlaps.filter(similarity.holds(F.col("count"), F.col("size"))),
        ["id"],
        "left_semi",
    )


def _find_blockwise_edges(clustered: DataFrame, similarity: Similarity) -> DataFrame:
    """Compare the sets in each cluster block by block, skipping block pairs within the cluster's largest group."""
    weight = F.greatest(F.size("shingles") / BLOCK_SHINGLES, F.lit(1 / BLOCK_TEXTS))
    block_layouts = (
        clustered.groupBy("cluster", "group")
        .agg(F.sum(weight).alias("weight"))
        .groupBy("cluster")
        .agg(
            F.max(F.struct("weight", "group"))["group"].alias("heaviest"),
            F.ceil(F.max("weight")).alias("heavy_blocks"),
            F.ceil(F.sum("weight") - F.max("weight")).alias("mixed_blocks"),
        )
    )
    is_heavy = F.col("group") == F.col("heaviest")
    n_heavy = F.col("heavy_blocks")
    n_mixed = F.col("mixed_blocks")

    def hash_to_block(n_blocks: Column) -> Column:
        return F.pmod(F.xxhash64("id"), n_blocks)

    def compare_blocks(tile: pa.Table) -> pa.Table:
        blocks = tile["block"].to_numpy()
        groups = tile["group"].to_numpy()
        left, right = (
            np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
        )
        shingles, offsets = ragged.from_lists(tile["shingles"])
        overlaps = _intersection_sizes(shingles, offsets, left, right)
        sizes = np.diff(offsets)
        i, j = np.nonzero(
            similarity.holds(overlaps, sizes[left, None] + sizes[right] - overlaps)
        )
        return pa.table(
            list(local_connected_components(groups[left[i]], groups[right[j]])),
            ["a", "b"],
        )

    paired_blocks = F.sequence(
        F.lit(0).cast("long"),
        F.when(is_heavy, n_mixed).otherwise(n_mixed + n_heavy) - 1,
    )
    return (
        lookup(clustered, block_layouts, ["cluster"])
        .withColumn(
            "block",
            F.when(is_heavy, n_mixed + hash_to_block(n_heavy)).otherwise(
                hash_to_block(n_mixed)
            ),
        )
        .select(
            "cluster",
            "block",
            "group",
            "shingles",
            F.explode(paired_blocks).alias("partner"),
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .groupBy("cluster", "low", "high")
        .applyInArrow(compare_blocks, "a long, b long")
    )


def _intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each left and right set using incidence matrix products. Not valid for self-pairs."""
    order = np.argsort(shingles)
    set_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[order]
    adjacent_equal = np.diff(shingles[order]) == 0
    equals_prev = np.append(False, adjacent_equal)
    equals_next = np.append(adjacent_equal, False)
    set_ids = set_ids[equals_prev | equals_next]
    columns = np.cumsum(~equals_prev[equals_prev | equals_next]) - 1
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for chunk_start in range(0, columns.max(initial=-1) + 1, _SHINGLES_PER_PRODUCT):
        chunk = slice(
            *np.searchsorted(
                columns, [chunk_start, chunk_start + _SHINGLES_PER_PRODUCT]
            )
        )
        incidence = np.zeros((len(offsets) - 1, _SHINGLES_PER_PRODUCT), np.float32)
        incidence[set_ids[chunk], columns[chunk] - chunk_start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps
