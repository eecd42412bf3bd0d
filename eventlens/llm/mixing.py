"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

To upsample a source 1.4 times, every document is included once and the remaining 0.4 is sampled.
Each document gets an inclusion probability p and a uniform draw u, and is ranked by
odds(u) / odds(p). The sample is a prefix of that ranking. Its size is fixed in the same unit as the
targets, such as words, so each source is within half a document of its target.

No full sort is needed. A histogram locates the bucket in which each source's sample ends, and only
that bucket is examined. The result is one cutoff per source, which avoids shuffling texts by id.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import unique_column_name
from eventlens.llm.documents import nested_literal
from eventlens.session import shuffle_partitions
from eventlens.storage import materialize, scratch_folder, temporary_folder

_SLICES_PER_PARTITION = 4


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up weights by source name, using ``default`` for unlisted and null sources."""
    weight = F.try_element_at(
        nested_literal(dict(weights), "map<string,double>"), F.col("source")
    )
    return F.coalesce(weight, F.lit(default))


def cycled_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources in code point order, with nulls last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return nested_literal(list(weights), "array<double>")[source_index % len(weights)]


def allocate_copies(
    docs: DataFrame,
    size: Column,
    weight: Column,
    *,
    total_share: float = 1.0,
    max_copies: int = 2,
    importance: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each row's number of ``copies`` in the mix, along with ``source_size`` and ``target``.

    A budget of ``total_share`` times the sum of ``size`` is split across ``source`` values by
    ``weight``, which is evaluated on one row per source. Each target is capped at ``max_copies``
    times the source size, and the excess is redistributed by weight. Within a source, inclusion
    probabilities are proportional to ``importance``, which defaults to ``log1p(size)``. A row whose
    probability reaches 1 is always sampled.

    Null is treated as a separate source, and a null size or importance counts as 0. Draws depend
    only on ``seed``, ``doc_id`` and size, so sampling is deterministic. Rows that match on those,
    including duplicate rows and rows with a null id, are sampled together.
    """
    if total_share < 0 or max_copies < 1:
        raise ValueError(
            "total_share must not be negative, and max_copies must be at least 1"
        )
    spark = docs.sparkSession
    size = F.greatest(size.cast("long"), F.lit(0))
    importance = F.greatest(
        F.log1p(size) if importance is None else importance, F.lit(0.0)
    )
    draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", size), 12) + 0.5
    ) / 2**52

    with temporary_folder(spark, "mix") as tmp_dir:
        units = docs.select("source", size, importance, draw)
        units = materialize(
            units.toDF("source", "size", "importance", "draw"), tmp_dir / "units"
        )
        quotas = materialize(
            _compute_quotas(units, weight, total_share, max_copies), tmp_dir / "quotas"
        )
        plans = _join_by_source(quotas, _compute_cutoffs(units, quotas), "sample")
        plans = materialize(plans, scratch_folder(spark, "mix"))

    plan_col = unique_column_name(docs, "plan")
    plan = F.col(plan_col)
    sampled = F.when(
        _position(draw, importance, plan) <= plan["sample"]["cutoff"], 1
    ).otherwise(0)
    output_columns = {
        "copies": (plan["whole_copies"] + sampled).cast("int"),
        "source_size": plan["source_size"],
        "target": plan["target"],
    }
    return (
        _join_by_source(docs, plans, plan_col)
        .withColumns(output_columns)
        .drop(plan_col)
    )


def mix_sources(docs: DataFrame, size: Column, weight: Column, **options) -> DataFrame:
    """Repeat each row, unchanged, by the number of copies from :func:`allocate_copies`."""
    row_col = unique_column_name(docs, "row")
    allocated = allocate_copies(
        docs.withColumn(row_col, F.struct("*")), size, weight, **options
    )
    return allocated.select(F.inline(F.array_repeat(row_col, F.col("copies"))))


def _join_by_source(df: DataFrame, per_source: DataFrame, struct_col: str) -> DataFrame:
    """Add the matching ``per_source`` row as ``struct_col`` using a null-safe left join."""
    lookup = per_source.select(F.struct("*").alias(struct_col))
    return df.join(
        lookup, F.col("source").eqNullSafe(F.col(struct_col)["source"]), "left"
    )


def _compute_quotas(
    units: DataFrame, weight: Column, total_share: float, max_copies: int
) -> DataFrame:
    """Compute each source's target and split it into whole copies and a remainder to sample."""
    sources = units.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sum(F.col("size") * F.col("importance")).alias("mass"),
    )
    sources = sources.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    size = F.col("source_size")
    weight = F.col("weight")

    # Water-filling: sources reach their cap in order of size / weight. Assuming a prefix is capped
    # never overestimates the others' allocation per unit weight, so the largest estimate is exact.
    asc_window = Window.orderBy(F.try_divide(size, weight).asc_nulls_last(), "source")
    full_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = asc_window.rowsBetween(Window.unboundedPreceding, -1)
    desc_window = Window.orderBy(
        F.try_divide(size, weight).desc_nulls_first(), F.desc("source")
    )
    capped_size = max_copies * F.coalesce(F.sum(size).over(preceding_window), F.lit(0))
    remaining = total_share * F.sum(size).over(full_window) - capped_size
    sources = sources.withColumn(
        "guess", F.try_divide(remaining, F.sum(weight).over(desc_window))
    )
    scale = F.coalesce(F.max("guess").over(full_window), F.lit(0.0))
    sources = sources.withColumn("target", F.least(scale * weight, max_copies * size))

    whole_copies = F.coalesce(F.floor(F.try_divide("target", size)), F.lit(0))
    remainder = F.col("target") - whole_copies * size
    return sources.withColumns({"whole_copies": whole_copies, "remainder": remainder})


def _position(draw: Column, importance: Column, quota: Column) -> Column:
    """Compute a document's Pareto sort key within its source, scaled to be roughly uniform.

    The key is below 0 if the inclusion probability is at least 1, above 1 if the probability is
    zero or null, and between 0 and 1 otherwise.
    """

    def odds(probability: Column) -> Column:
        return F.try_divide(probability, 1 - probability)

    prob = F.try_divide(importance * quota["remainder"], quota["mass"])
    rank = odds(draw) / odds(prob)
    scaled = rank * odds(quota["remainder"] / quota["source_size"])
    return (
        F.when(prob >= 1, -draw)
        .when(prob > 0, scaled / (1 + scaled))
        .otherwise(1 + draw)
    )


def _compute_cutoffs(units: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find each source's cutoff: the last position that moves its sample closer to its quota."""
    quota = F.col("quota")
    position = _position(F.col("draw"), F.col("importance"), quota)
    num_buckets = _SLICES_PER_PARTITION * shuffle_partitions(units.sparkSession)
    bucketed = (
        _join_by_source(units, quotas, "quota")
        .where(quota["remainder"] > 0)
        .select(
            "source",
            "size",
            quota["remainder"].alias("wanted"),
            position.alias("position"),
        )
        .withColumn("slice", F.floor(F.col("position") * num_buckets))
    )
    size, remaining = F.col("size"), F.col("wanted")
    last_buckets = _remaining_quota(bucketed, "slice").where(
        (remaining > 0) & (remaining <= size)
    )
    last = F.col("last")
    candidates = _join_by_source(bucketed, last_buckets, "last").where(
        F.col("slice") == last["slice"]
    )
    totals = _remaining_quota(
        candidates.withColumn("wanted", last["wanted"]), "position"
    )
    # If the first position in the last bucket is excluded, place the cutoff just before it.
    just_before = F.col("position") - F.greatest(
        F.abs("position") * 2**-51, F.lit(1e-300)
    )
    cutoff = F.when(2 * remaining >= size, F.col("position")).when(
        remaining > 0, just_before
    )
    return totals.groupBy("source").agg(F.max(cutoff).alias("cutoff"))


def _remaining_quota(df: DataFrame, order_col: str) -> DataFrame:
    """Sum sizes by source and ``order_col``, and subtract the preceding total from ``wanted``."""
    totals = df.groupBy("source", "wanted", order_col).agg(F.sum("size").alias("size"))
    preceding = F.sum("size").over(
        Window.partitionBy("source").orderBy(order_col)
    ) - F.col("size")
    return totals.withColumn("wanted", F.col("wanted") - preceding)
