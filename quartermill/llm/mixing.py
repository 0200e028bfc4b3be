"""Mix sources to target weights using Pareto order sampling (Rosén 1997), implemented in pure Spark SQL.

Each source is assigned a target word count. Its documents are first replicated as many times as the whole source fits
into that target. The remainder is filled with a fixed-size sample: each document has an inclusion probability for one
extra copy and is ranked by the odds of a uniform draw divided by its inclusion odds. Documents are selected in rank
order until the sample is full. Sample size is measured in words rather than documents, because a few long documents
could otherwise push a source far from its target.

Only a narrow table of document sizes is shuffled. One rank cutoff per source is then joined back to the documents.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartermill.llm.columns import (
    WORD_PATTERN,
    column,
    columns_except,
    temp_column_name,
    text_or_empty,
)
from quartermill.llm.skew import lookup, exclusive_running_totals
from quartermill.sources.scratch import materialize

# Maps a source name to its weight. Evaluated on a DataFrame with one row per source.
Weights = Callable[[Column], Column]

# Ranks are log odds ratios, whose density is at most 1/4, so a fine cell holds about 1/4096 of a source.
_COARSE_CELLS_PER_UNIT = 4
_FINE_CELLS_PER_UNIT = 1024

# Probabilities are clamped this far from 0 and 1 to keep the log odds finite.
_PROBABILITY_EPSILON = 1e-9


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    """Look up weights by source name, using ``default`` for unlisted and null sources."""
    weight_map = F.create_map(
        *map(
            F.lit, chain.from_iterable((name, float(w)) for name, w in weights.items())
        )
    )
    return lambda source: F.coalesce(
        F.try_element_at(weight_map.cast("map<string,double>"), source), F.lit(default)
    )


def round_robin_weights(weights: Sequence[float]) -> Weights:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def get_weight(source: Column) -> Column:
        position = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.get(
            F.lit([float(weight) for weight in weights]), position % len(weights)
        )

    return get_weight


def word_count(text_col: str = "text") -> Column:
    return F.regexp_count(text_or_empty(text_col), F.lit(WORD_PATTERN))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    importance: Column | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies``, the number of times each row appears in the mix.

    A budget of ``total_share`` times the corpus size is split across sources by weight. Each target is capped at
    ``max_copies`` times the source size, and the excess is redistributed to the other sources by weight. The selected
    word count of a source differs from its target by at most half a document.

    ``size`` defaults to the word count of ``text``; null sizes count as zero. The inclusion probability of the extra
    copy is proportional to ``importance``. It defaults to the log of the size, which slightly favours whole documents
    over fragments.

    Null is treated as a regular source. A source with no words or no weight has a target of zero. Rows with the same id
    and size share a random draw, so they count as one document and are sampled together. The result is deterministic
    for a given seed.
    """
    metrics_col = temp_column_name("measures")
    join_key = temp_column_name("source")
    plan_col = temp_column_name("plan")
    size = F.greatest((word_count() if size is None else size).cast("long"), F.lit(0))
    metrics = F.struct(
        size.alias("size"),
        F.xxhash64(column(id_col), F.lit(seed)).alias("seed"),
        (F.lit(None) if importance is None else _non_negative(importance))
        .cast("double")
        .alias("importance"),
    )
    # Wrap the source in a struct to make the join key null-safe.
    source = F.struct(column(source_col).cast("string").alias("name"))
    with_metrics = docs.select(
        "*", source.alias(join_key), F.explode(F.array(metrics)).alias(metrics_col)
    )

    sizes = materialize(
        with_metrics.select(
            F.col(join_key).alias("source"), F.col(metrics_col).alias("own")
        ),
        "document-sizes",
    )
    quotas = materialize(
        _compute_quotas(sizes, weights, total_share, max_copies), "source-quotas"
    )
    plans = quotas.join(_compute_rank_cutoffs(sizes, quotas), "source", "left")
    plans = plans.select(
        F.col("source").alias(join_key),
        F.col("quota").withField("cut_off", F.col("cut_off")).alias(plan_col),
    )

    quota = F.col(plan_col)
    is_sampled = F.coalesce(
        _sampling_rank(F.col(metrics_col), quota) <= quota["cut_off"], F.lit(False)
    )
    output_cols = {
        "size": F.col(metrics_col)["size"],
        "source_size": quota["source_size"],
        "target": quota["target"],
        "copies": (quota["certain"] + is_sampled.cast("int")).cast("int"),
    }
    input_cols = columns_except(docs, output_cols)
    return lookup(with_metrics, plans, [join_key]).select(
        *input_cols, *(value.alias(name) for name, value in output_cols.items())
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index."""
    copy_indices = F.transform(
        F.array_repeat(F.lit(0), "copies"), lambda _, index: index
    )
    return mixed.withColumn("copy", F.explode(copy_indices))


def _compute_quotas(
    sizes: DataFrame, weights: Weights, total_share: float, max_copies: int
) -> DataFrame:
    """Compute each source's target, guaranteed copies, words left to sample and probability per unit of importance.

    Targets are allocated by water-filling: each is the source's weight times a common level, limited by its cap.
    Capping the sources in saturation order gives a candidate level at each step, and the highest of these allocates
    the budget exactly.
    """
    metrics = F.col("own")
    size = F.col("source_size")
    weight = F.col("weight")
    sources = (
        sizes.groupBy("source")
        .agg(
            F.sum(metrics["size"]).alias("source_size"),
            _deterministic_sum(metrics["size"] * _importance(metrics)).alias("mass"),
        )
        .withColumn("weight", _non_negative(weights(F.col("source.name"))))
    )
    cap = size * max_copies
    saturation_order = Window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "source"
    )
    full_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    remaining_words = total_share * F.sum(size).over(full_window) - (
        F.sum(cap).over(running_window) - cap
    )
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    with_levels = sources.withColumn(
        "level", F.try_divide(remaining_words, remaining_weight)
    )
    level = F.coalesce(F.max("level").over(full_window), F.lit(0.0))
    targets = with_levels.withColumn(
        "target", F.least(weight * level, cap.cast("double"))
    )

    guaranteed_copies = F.coalesce(F.floor(F.try_divide("target", size)), F.lit(0))
    remainder = F.col("target") - guaranteed_copies * size
    quota = F.struct(
        "source_size",
        "target",
        guaranteed_copies.alias("certain"),
        remainder.alias("remainder"),
        F.try_divide(remainder, F.col("mass")).alias("chance"),
    )
    return targets.select("source", quota.alias("quota"))


def _compute_rank_cutoffs(sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Compute each source's maximum sampled rank. A document is included if it moves the sample closer to its target."""
    metrics = F.col("own")
    quota = F.col("quota")
    rank = F.col("rank")
    ranked = (
        lookup(sizes, quotas.filter(quota["remainder"] > 0), ["source"])
        .select(
            F.struct("source", quota["remainder"].alias("words")).alias("sample"),
            metrics["size"].alias("amount"),
            _sampling_rank(metrics, quota).alias("rank"),
        )
        .withColumns(
            {
                "coarse": F.floor(rank * _COARSE_CELLS_PER_UNIT),
                "fine": F.floor(rank * _FINE_CELLS_PER_UNIT),
            }
        )
    )
    return (
        exclusive_running_totals(ranked, "sample", ["coarse", "fine", "rank"])
        .filter(F.col("before") + F.col("amount") / 2 < F.col("sample.words"))
        .groupBy(F.col("sample.source").alias("source"))
        .agg(F.max(rank).alias("cut_off"))
    )


def _sampling_rank(metrics: Column, quota: Column) -> Column:
    """Return the log odds ratio of a document's uniform draw to its inclusion probability."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(metrics["seed"], metrics["size"]), 12) + 0.5
    ) / 2.0**52
    prob = F.least(
        F.greatest(quota["chance"] * _importance(metrics), F.lit(_PROBABILITY_EPSILON)),
        F.lit(1 - _PROBABILITY_EPSILON),
    )
    return F.log(uniform / (1 - uniform) / (prob / (1 - prob)))


def _importance(metrics: Column) -> Column:
    return F.coalesce(metrics["importance"], F.log(metrics["size"] + 2))


def _non_negative(value: Column) -> Column:
    """Replace null, NaN and negative values with zero."""
    return F.greatest(F.nanvl(value.cast("double"), F.lit(0.0)), F.lit(0.0))


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so the result is independent of row order and reruns produce bit-identical ranks."""
    return F.sum(value.cast("decimal(38,12)")).cast("double")
