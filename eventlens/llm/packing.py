"""Build training batches from length buckets whose boundaries minimise padding.

Spark computes a histogram of sequence lengths with at most ``max_length`` entries, and dynamic
programming over it selects the boundaries. Each bucket is then shuffled and split into batches of
as many padded sequences as fit in the token budget.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import deque
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import skew_join_aggregate
from eventlens.llm.documents import nested_literal
from eventlens.llm.numbering import number_rows
from eventlens.session import shuffle_partitions
from eventlens.storage import materialize, scratch_folder

_COPIES_PER_BLOCK = 4096


def pack_into_batches(
    docs: DataFrame,
    length: Column,
    *,
    max_length: int = 4096,
    bucket_count: int = 16,
    token_budget: int = 65536,
    seed: int = 0,
) -> DataFrame:
    """Assign documents of ``length`` tokens to batches, returning one row per sequence.

    A sequence covers ``n_tokens`` tokens of ``doc_id`` starting at ``token_start``. Documents
    longer than ``max_length`` are split without truncation. Each sequence is padded to the
    ``padded_length`` of its ``bucket`` and assigned a ``batch_id`` and ``slot``. Both are
    consecutive from 0, and only the last batch of a bucket may be partial.

    Rows with the same id (including null) and length are distinguished by ``copy`` and shuffled
    independently. A document whose length is 0 or null gets one row with a null bucket and batch.
    """
    if not 1 <= max_length <= token_budget or bucket_count < 1:
        raise ValueError(
            "a batch needs a bucket, and room for a sequence of max_length"
        )
    lengths = docs.select(
        "doc_id", F.greatest(length.cast("long"), F.lit(0)).alias("length")
    )
    sequences = _split_into_sequences(lengths, max_length)
    sequences = materialize(sequences, scratch_folder(docs.sparkSession, "packing"))
    non_empty = sequences.where(F.col("n_tokens") > 0)

    histogram = dict(non_empty.groupBy("n_tokens").count().collect())
    boundaries = optimal_boundaries(histogram, bucket_count)
    bucket_ids = [
        bisect_left(boundaries, n_tokens) for n_tokens in range(max_length + 1)
    ]
    bucket_sizes = [0] * len(boundaries)
    for n_tokens, count in histogram.items():
        bucket_sizes[bucket_ids[n_tokens]] += count
    batch_sizes = [token_budget // boundary for boundary in boundaries]
    batch_counts = [
        -(-count // batch_size) for count, batch_size in zip(bucket_sizes, batch_sizes)
    ]

    def lookup_by_bucket(values: list[int]) -> Column:
        return nested_literal(values, "array<bigint>")[F.col("bucket")]

    bucketed = non_empty.withColumn(
        "bucket", nested_literal(bucket_ids, "array<int>")[F.col("n_tokens")]
    )
    key_cols = ["doc_id", "copy", "token_start", "n_tokens"]
    ranked = number_rows(bucketed, "rank", "bucket", key_cols, seed=seed)
    rank = F.col("rank")
    batch_size = lookup_by_bucket(batch_sizes)
    batch_offset = lookup_by_bucket(list(accumulate(batch_counts, initial=0)))
    assigned = ranked.select(
        *bucketed.columns,
        lookup_by_bucket(boundaries).cast("int").alias("padded_length"),
        (batch_offset + F.call_function("div", rank, batch_size)).alias("batch_id"),
        (rank % batch_size).cast("int").alias("slot"),
    )
    return assigned.unionByName(
        sequences.where(F.col("n_tokens") == 0), allowMissingColumns=True
    )


def padded_batches(
    docs: DataFrame,
    tokens: Column,
    *,
    pad_token: int = 0,
    max_length: int = 4096,
    **options,
) -> DataFrame:
    """Build the batches planned by :func:`pack_into_batches` from a column of token ids.

    Returns one row per ``batch_id`` with its ``padded_length`` and its ``sequences`` ordered by
    ``slot``, so no row exceeds the token budget. Each sequence has ``doc_id``, ``token_start``,
    ``n_tokens``, and ``input_ids`` right-padded with ``pad_token``.

    Duplicate rows are all packed, regardless of id. Null and empty token arrays are skipped.
    ``docs`` is scanned twice, so materialize the tokens first if they are expensive to compute.
    """
    encoded = docs.select("doc_id", tokens.alias("tokens")).where(F.size("tokens") > 0)
    # Ids may be duplicated or null, so include a hash of the tokens in the document key.
    doc_key = F.struct(F.col("doc_id"), F.xxhash64("tokens").alias("hash"))
    encoded = encoded.withColumn("doc_id", doc_key)
    plan = pack_into_batches(
        encoded, F.size("tokens"), max_length=max_length, **options
    )

    def extract_chunk(start: Column) -> Column:
        chunk = F.slice("tokens", start + 1, max_length)
        return F.struct(start.cast("long").alias("token_start"), chunk.alias("tokens"))

    join_key = F.struct("doc_id", "token_start").alias("piece")
    starts = F.sequence(F.lit(0), F.size("tokens") - 1, F.lit(max_length))
    chunks = encoded.select("doc_id", F.inline(F.transform(starts, extract_chunk)))
    chunks = chunks.groupBy(join_key).agg(F.first("tokens").alias("tokens"))

    padding = F.array_repeat(
        F.lit(pad_token), F.col("padded_length") - F.col("n_tokens")
    )
    input_ids = F.concat("tokens", padding).alias("input_ids")
    sequence = F.struct("slot", "doc_id.doc_id", "token_start", "n_tokens", input_ids)
    return (
        skew_join_aggregate(plan.select("*", join_key), chunks, "piece")
        .groupBy("batch_id", "padded_length")
        .agg(F.sort_array(F.collect_list(sequence)).alias("sequences"))
    )


def optimal_boundaries(histogram: Mapping[int, int], bucket_count: int) -> list[int]:
    """Choose at most ``bucket_count`` padded lengths that minimise total padding.

    ``histogram`` maps each length to its sequence count, which must be positive.
    """
    lengths = sorted(histogram)
    cum_counts = list(accumulate((histogram[length] for length in lengths), initial=0))
    # costs[j]: minimum tokens after padding for the j shortest lengths, using the buckets so far.
    costs = [0, *(length * count for length, count in zip(lengths, cum_counts[1:]))]
    backpointers = [[0] * len(costs)]
    for _ in range(min(bucket_count, len(lengths)) - 1):
        costs, starts = _add_bucket(costs, lengths, cum_counts)
        backpointers.append(starts)
    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return boundaries[::-1]


def _add_bucket(
    costs: list[int], lengths: list[int], cum_counts: list[int]
) -> tuple[list[int], list[int]]:
    """Return the minimum cost and optimal last-bucket start for each end, given one more bucket.

    Uses the convex hull trick: each start's cost is linear in the bucket's padded length. Slopes
    and lengths are both monotonic, so a deque of non-dominated lines gives a linear-time pass.
    """

    def cost(start: int, end: int) -> int:
        return costs[start] + lengths[end - 1] * (cum_counts[end] - cum_counts[start])

    def is_dominated(first: int, middle: int, last: int) -> bool:
        rise = costs[middle] - costs[first]
        run = cum_counts[middle] - cum_counts[first]
        return (costs[last] - costs[middle]) * run <= rise * (
            cum_counts[last] - cum_counts[middle]
        )

    min_costs, starts, hull = [0], [0], deque([0])
    for end in range(1, len(costs)):
        while len(hull) > 1 and cost(hull[1], end) <= cost(hull[0], end):
            hull.popleft()
        min_costs.append(cost(hull[0], end))
        starts.append(hull[0])
        while len(hull) > 1 and is_dominated(hull[-2], hull[-1], end):
            hull.pop()
        hull.append(end)
    return min_costs, starts


def _split_into_sequences(lengths: DataFrame, max_length: int) -> DataFrame:
    """Split documents into sequences, numbering duplicates in blocks spread across partitions."""
    length = F.col("length")
    start = F.col("token_start")
    first_copy = F.col("first_copy")
    block_starts = F.sequence(F.lit(0), F.col("count") - 1, F.lit(_COPIES_PER_BLOCK))
    copy_ids = F.sequence(
        first_copy, F.least(first_copy + _COPIES_PER_BLOCK, F.col("count")) - 1
    )
    starts = F.sequence(F.lit(0), F.greatest(length - 1, F.lit(0)), F.lit(max_length))
    n_tokens = F.least(length - start, F.lit(max_length)).cast("int")
    return (
        lengths.groupBy("doc_id", "length")
        .count()
        .withColumn("first_copy", F.explode(block_starts))
        .repartition(
            shuffle_partitions(lengths.sparkSession), "doc_id", length, first_copy
        )
        .withColumn("copy", F.explode(copy_ids))
        .withColumn("token_start", F.explode(starts))
        .select("doc_id", "copy", "token_start", n_tokens.alias("n_tokens"))
    )
