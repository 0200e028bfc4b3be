"""Document fingerprints as bottom-k sketches of shingle hashes (Broder 1997; Beyer et al. 2007), in pure Spark SQL.

A sketch is the ascending array of the ``k`` smallest distinct 64-bit hashes of a text's word shingles. It is a uniform
sample of the shingles that is consistent across texts, so two sketches can estimate their texts' overlap. A sketch with
fewer than ``k`` hashes is complete, and estimates between such sketches are exact. Sketches can be compared or merged
only if they were built with the same ``k`` and shingle width. A null sketch yields null estimates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartermill.llm.columns import (
    WORD_PATTERN,
    column,
    let,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
)

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_MAX_HASH = 2**63 - 1


def with_sketches(
    df: DataFrame,
    k: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Add each row's ``sketch``, its hex-encoded ``fingerprint`` and the estimated ``distinct_shingles`` count."""

    def build_struct(sketch: Column) -> Column:
        estimate = distinct_shingles(sketch, k).alias("distinct_shingles")
        return F.struct(
            sketch.alias("sketch"),
            to_fingerprint(sketch).alias("fingerprint"),
            estimate,
        )

    return with_struct_fields(
        df, let(compute_sketch(text_or_empty(text_col), k, shingle_words), build_struct)
    )


def compute_sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of a text, ignoring differences in whitespace.

    Text shorter than the shingle width forms a single shingle. Null text or text without words yields an empty sketch.
    """

    def sketch_words(words: Column) -> Column:
        def hash_shingle(_: Column, start: Column) -> Column:
            return F.shiftrightunsigned(
                F.xxhash64(*(F.get(words, start + i) for i in range(shingle_words))), 1
            )

        first_words = F.slice(
            words, 1, F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
        )
        return _bottom_k(F.array_distinct(F.transform(first_words, hash_shingle)), k)

    return let(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0),
        sketch_words,
    )


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union of two shingle sets. Merging chunks that overlap by ``shingle_words - 1`` words
    gives exactly the sketch of the full text."""
    return _bottom_k(F.array_union(left, right), k)


def merge_sketches_by_key(
    df: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE, sketch_col: str = "sketch"
) -> DataFrame:
    """Merge the sketches for each key, such as a book's chapters or a source's documents. Null sketches are ignored.

    Each task keeps only ``k`` hashes per key before the shuffle by key, so a key can have any number of rows.
    """
    hash_col = temp_column_name("hash")
    rank_col = temp_column_name("rank")
    key_cols = list(map(column, keys))
    return (
        df.select(*key_cols, F.explode_outer(column(sketch_col)).alias(hash_col))
        .distinct()
        .withColumn(
            rank_col,
            F.row_number().over(
                Window.partitionBy(*key_cols).orderBy(F.asc_nulls_last(hash_col))
            ),
        )
        .filter(F.col(rank_col) <= k)
        .groupBy(*key_cols)
        .agg(F.sort_array(F.collect_list(hash_col)).alias(sketch_col))
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches. Two empty texts have similarity 1."""
    intersection_size = F.size(F.array_intersect(left, right))
    union_size = _count_up_to(
        F.array_union(left, right),
        F.least(_sketch_threshold(left, k), _sketch_threshold(right, k)),
    )
    return F.when(F.array_size(left) + F.array_size(right) == 0, 1.0).otherwise(
        F.try_divide(intersection_size, union_size)
    )


def estimate_containment(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of the left text's shingles that occur in the right text. An empty left text yields 1.

    Returns null if the left text is so much smaller that none of its hashes fall in the right sketch's sampled range.
    """
    containment = F.try_divide(
        F.array_size(F.array_intersect(left, right)),
        _count_up_to(left, _sketch_threshold(right, k)),
    )
    return F.when((F.array_size(left) == 0) & right.isNotNull(), 1.0).otherwise(
        containment
    )


def distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Return an unbiased estimate of the distinct shingle count, with a relative error of about ``1 / sqrt(k)``."""
    estimate = F.try_divide(F.lit(float((k - 1) * _MAX_HASH)), F.get(sketch, k - 1))
    return F.coalesce(estimate, F.array_size(sketch).cast("double"))


def to_fingerprint(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def from_fingerprint(fingerprint: Column) -> Column:
    hex_hashes = F.regexp_extract_all(fingerprint, F.lit(".{16}"), 0)
    return F.transform(hex_hashes, lambda digits: F.conv(digits, 16, 10).cast("long"))


def _bottom_k(distinct_hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(distinct_hashes), 1, k)


def _sketch_threshold(sketch: Column, k: int) -> Column:
    """Return the value up to which the sketch contains every shingle hash of its text."""
    return F.coalesce(F.get(sketch, k - 1), F.lit(_MAX_HASH))


def _count_up_to(hashes: Column, threshold: Column) -> Column:
    return let(
        threshold,
        lambda limit: F.array_size(F.filter(hashes, lambda value: value <= limit)),
    )
