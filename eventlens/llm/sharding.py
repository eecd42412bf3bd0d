"""Partition documents into byte-balanced shards with similar metadata, using a k-d tree.

The tree is built one level at a time. Spark computes each node's bounding box, then finds the
weighted median along the widest axis by iteratively refining a histogram. Both steps use map-side
partial aggregation, so rows are never sorted and skewed values add no extra cost.
Only one row per node is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from eventlens.functions.columns import unique_column_name, with_column_once
from eventlens.llm.documents import nested_literal
from eventlens.llm.numbering import number_rows
from eventlens.storage import materialize, temporary_folder

MAX_SHARDS = 2**18

# A key is a coordinate followed by a hash of the id, so that a split can separate equal values.
_COORDINATE_BITS, _TIE_BITS = 30, 32
_HISTOGRAM_BINS = 4096
_LEVELS_SCHEMA = "array<array<struct<axis: int, last_left: bigint>>>"
_SEARCHES_SCHEMA = "array<struct<axis: int, low: bigint, high: bigint, wanted: bigint>>"


@dataclass(frozen=True)
class _Node:
    """A tree node that covers shards ``first`` to ``first + count - 1``."""

    first: int
    count: int
    bytes_before: int

    @property
    def left_count(self) -> int:
        return (self.count + 1) // 2

    def children(self, left_bytes: int) -> tuple[_Node, _Node]:
        right_start = self.first + self.left_count
        right_count = self.count - self.left_count
        return (
            _Node(self.first, self.left_count, self.bytes_before),
            _Node(right_start, right_count, self.bytes_before + left_bytes),
        )


@dataclass(frozen=True)
class _MedianSearch:
    """State of a weighted median search over the key range ``low`` to ``high``.

    ``passed`` bytes precede the range, and the median is at byte offset ``wanted`` within it.
    """

    axis: int
    low: int
    high: int
    weight: int
    wanted: int
    passed: int = 0

    def is_open(self, slack: float) -> bool:
        return (
            self.low < self.high
            and self.weight > slack
            and 0 < self.wanted < self.weight
        )

    def narrowed_to(self, median_bin: Row) -> _MedianSearch:
        offset = self.wanted - median_bin.before
        bytes_before = self.passed + median_bin.before
        return _MedianSearch(
            self.axis,
            median_bin.low,
            median_bin.high,
            median_bin.weight,
            offset,
            bytes_before,
        )

    def nearer_end(self) -> tuple[int, int]:
        """Split at the bound nearest the median and return the left side's last key and bytes."""
        if 2 * self.wanted >= self.weight:
            return self.high, self.passed + self.weight
        return self.low - 1, self.passed


_ALL_LEFT = _MedianSearch(
    axis=0, low=0, high=2 ** (_COORDINATE_BITS + _TIE_BITS), weight=0, wanted=0
)


@dataclass(frozen=True)
class ShardTree:
    """A fitted k-d tree that routes any row with the same metadata columns, without a shuffle."""

    shard_count: int
    keys: Column
    levels: list[list[dict[str, int]]]
    leaves: list[int]

    def route(self, docs: DataFrame) -> DataFrame:
        """Add each document's ``shard``."""
        keys_col = unique_column_name(docs, "keys")
        node_col = unique_column_name(docs, "node")
        assigned_df = _assign_nodes(
            docs.withColumn(keys_col, self.keys), keys_col, node_col, self.levels
        )
        shard = nested_literal(self.leaves, "array<int>")[F.col(node_col)]
        return assigned_df.withColumn("shard", shard).drop(keys_col, node_col)

    def place(self, docs: DataFrame) -> DataFrame:
        """Add ``shard`` and ``slot``, a contiguous 0-based index in a reproducible random order."""
        # Shards are balanced by bytes, so a shard of short documents has more rows than average.
        max_share = min(1.0, 16 / self.shard_count)
        return number_rows(
            self.route(docs), "slot", "shard", ["doc_id"], largest_share=max_share
        )

    def write(self, docs: DataFrame, path: str) -> None:
        """Write the documents to a new Parquet table with one ``shard=N`` partition per shard."""
        self.route(docs).hint("rebalance", "shard").write.partitionBy("shard").parquet(
            path
        )


def fit_shard_tree(
    docs: DataFrame,
    dimensions: Sequence[Column],
    size: Column,
    *,
    target_bytes: int | None = None,
    shard_count: int | None = None,
    tolerance: float = 0.001,
) -> ShardTree:
    """Fit a k-d tree whose leaves each hold ``target_bytes``, or ``1 / shard_count`` of the total.

    Numeric dimensions keep their order and others are hashed. Bounding box widths are normalised
    to the whole table's range. A node with an odd shard count gives the extra one to its left
    child. A shard's size deviates from the mean by at most the size of the largest document or
    ``tolerance`` times the mean.

    Null, NaN and infinite metadata sort first on their axis, and a null size counts as 0. Ties are
    broken by a hash of ``doc_id``, so tied rows are only inseparable if their ids are equal or
    null. With few or very large documents, some shards are empty.
    """
    if (target_bytes is None) == (shard_count is None) or not dimensions:
        raise ValueError(
            "give at least one dimension, and either target_bytes or shard_count"
        )
    values = [_as_number(docs, dimension) for dimension in dimensions]
    weight = F.coalesce(size.cast("long"), F.lit(0))
    with temporary_folder(docs.sparkSession, "shards") as temp_dir:
        points_df = docs.select(
            "doc_id", F.array(*values).alias("values"), weight.alias("weight")
        )
        points_df = materialize(points_df, temp_dir)
        stored_values = [F.col("values")[axis] for axis in range(len(values))]
        root_box = points_df.agg(*_bounding_box_aggregates(stored_values)).first()
        total_bytes = root_box.weight or 0
        count = (
            max(1, ceil(total_bytes / target_bytes))
            if shard_count is None
            else shard_count
        )
        if not 1 <= count <= MAX_SHARDS:
            raise ValueError(
                f"cannot make {count} shards; the range is 1 to {MAX_SHARDS}"
            )

        points_df = points_df.select(
            _keys(stored_values, root_box).alias("keys"), "weight"
        )
        nodes, levels = [_Node(0, count, 0)], []
        while any(node.count > 1 for node in nodes):
            assigned_df = _assign_nodes(points_df, "keys", "node", levels)
            searches = _init_median_searches(
                assigned_df, nodes, len(values), total_bytes / count
            )
            medians = _find_weighted_medians(
                assigned_df, searches, slack=tolerance * total_bytes / count
            )
            splits = zip(searches, medians)
            levels.append(
                [{"axis": search.axis, "last_left": key} for search, (key, _) in splits]
            )
            nodes = [
                child
                for node, (_, left_bytes) in zip(nodes, medians)
                for child in node.children(left_bytes)
            ]
    return ShardTree(
        count, _keys(values, root_box), levels, [node.first for node in nodes]
    )


def _as_number(docs: DataFrame, dimension: Column) -> Column:
    if not isinstance(docs.select(dimension).schema[0].dataType, NumericType):
        return F.when(dimension.isNotNull(), F.xxhash64(dimension).cast("double"))
    # Halve the values so that the difference between any two cannot overflow to infinity.
    value = dimension.cast("double") / 2
    return F.when(F.abs(value) < float("inf"), value)


def _bounding_box_aggregates(axes: Sequence[Column]) -> list[Column]:
    return [
        F.array(*map(F.min, axes)).alias("lows"),
        F.array(*map(F.max, axes)).alias("highs"),
        F.sum("weight").alias("weight"),
    ]


def _keys(values: Sequence[Column], root_box: Row) -> Column:
    """Min-max scale each value using the root bounding box and append the tie-breaking hash."""
    tiebreaker = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _TIE_BITS)
    keys = []
    for value, low, high in zip(values, root_box.lows, root_box.highs):
        scaled = F.lit(0.0) if low == high else (value - low) / (high - low)
        bucket = F.floor(
            F.least(F.greatest(scaled, F.lit(0)), F.lit(1)) * (2**_COORDINATE_BITS - 2)
        )
        coordinate = F.when(value.isNull(), 0).otherwise(bucket + 1)
        keys.append(F.shiftleft(coordinate, _TIE_BITS) + tiebreaker)
    return F.array(*keys)


def _assign_nodes(
    df: DataFrame, keys_col: str, node_col: str, levels: list[list[dict]]
) -> DataFrame:
    """Add the index of the node that each row reaches after traversing ``levels``."""

    def get_child_index(parent: Column, splits: Column) -> Column:
        split = splits[parent]
        return 2 * parent + (F.col(keys_col)[split["axis"]] > split["last_left"]).cast(
            "int"
        )

    return with_column_once(
        df,
        node_col,
        F.aggregate(nested_literal(levels, _LEVELS_SCHEMA), F.lit(0), get_child_index),
    )


def _init_median_searches(
    assigned_df: DataFrame, nodes: list[_Node], n_axes: int, mean_bytes: float
) -> list[_MedianSearch]:
    """Create one median search per node.

    Splits target multiples of the mean shard size, so their errors do not accumulate.
    """
    searches = [_ALL_LEFT] * len(nodes)
    boxes_df = assigned_df.groupBy("node").agg(
        *_bounding_box_aggregates([F.col("keys")[axis] for axis in range(n_axes)])
    )
    for box in boxes_df.collect():
        node = nodes[box.node]
        if node.count > 1:
            bounds = zip(box.lows, box.highs)
            widths = [(high >> _TIE_BITS) - (low >> _TIE_BITS) for low, high in bounds]
            axis = widths.index(max(widths))
            offset = (
                round((node.first + node.left_count) * mean_bytes) - node.bytes_before
            )
            searches[box.node] = _MedianSearch(
                axis, box.lows[axis], box.highs[axis], box.weight, offset
            )
    return searches


def _find_weighted_medians(
    assigned_df: DataFrame, searches: list[_MedianSearch], slack: float
) -> list[tuple[int, int]]:
    """Refine all searches together until each spans a single key or at most ``slack`` bytes."""
    searches = list(searches)
    while any(search.is_open(slack) for search in searches):
        active_searches = [
            asdict(search) if search.is_open(slack) else None for search in searches
        ]
        for median_bin in _find_median_bins(
            assigned_df, nested_literal(active_searches, _SEARCHES_SCHEMA)
        ).collect():
            searches[median_bin.node] = searches[median_bin.node].narrowed_to(
                median_bin
            )
    return [search.nearer_end() for search in searches]


def _find_median_bins(assigned_df: DataFrame, searches: Column) -> DataFrame:
    search = searches[F.col("node")]
    key = F.col("keys")[search["axis"]]
    low = search["low"]
    high = search["high"]
    scaled = (key - low) / (high - low)
    bins_df = (
        assigned_df.where(key.between(low, high))
        .select(
            "node",
            "weight",
            key.alias("key"),
            F.floor(scaled * _HISTOGRAM_BINS).alias("bin"),
        )
        .groupBy("node", "bin")
        .agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("weight").alias("weight"),
        )
    )

    def advance_to_median(current_bin: Column, next_bin: Column) -> Column:
        cumulative_weight = current_bin["before"] + current_bin["weight"]
        candidate_bin = next_bin.withField("before", cumulative_weight)
        return F.when(cumulative_weight < search["wanted"], candidate_bin).otherwise(
            current_bin
        )

    histogram = F.sort_array(F.collect_list(F.struct("low", "high", "weight")))
    initial_bin = F.expr(
        "named_struct('low', 0L, 'high', 0L, 'weight', 0L, 'before', 0L)"
    )
    medians_df = bins_df.groupBy("node").agg(
        F.aggregate(histogram, initial_bin, advance_to_median).alias("found")
    )
    return medians_df.select("node", "found.*")
