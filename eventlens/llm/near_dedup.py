"""Near-duplicate detection using MinHash LSH, candidate star graphs and exact verification.

Documents with identical shingle sets collapse into one *node*. Each LSH bucket connects its nodes
to its smallest node, so a node adds at most one edge per band regardless of bucket size. The edges
of a centre form a *star*, and any two nodes that share a bucket also share a star. Candidates are
verified against their full shingle sets, in blocks of bounded size:

1. Compare the centre with every leaf, then compare each unmatched leaf with the rest of its block.
   This resolves every star that fits in one block or whose leaves are all similar.
2. In the remaining stars, use shingles unique to one component to prune most candidates. Retry the
   rest, centred on the leaf with the lowest proportion of such shingles.
3. Compare leaves that are still outside their star's largest component with each of its blocks.

A block emits only edges that merge two components, so it never emits more edges than it has nodes.

The documents are scanned twice: to compute signatures and to fetch candidate texts. Each step works
on a subset of the previous step's nodes and reads the texts that step materialized.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import skew_join_aggregate
from eventlens.llm import arrays
from eventlens.llm.documents import text_or_empty
from eventlens.llm.minhash import SetBlock, MinHashSimilarity
from eventlens.operators.components import connected_components
from eventlens.operators.sieve import BloomFilter
from eventlens.session import shuffle_partitions
from eventlens.storage import Location, materialize, scratch_folder, temporary_folder

BLOCK_SHINGLES = 2**19

_MIN_BLOCK_SHINGLES = 2**14
_NODE_OVERHEAD = 128
_SLICE_BYTES = 2**21
_SIGNATURE_SCHEMA = (
    "doc_id bigint, key string, n_shingles bigint, digest binary, buckets array<bigint>"
)


def group_near_duplicates(
    docs: DataFrame,
    similarity: MinHashSimilarity = MinHashSimilarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A text shorter than one
    shingle gets a single shingle of all its words, and a text without words matches nothing.
    ``component_id`` is the smallest id in the connected component, and that document is kept. Rows
    with a null id are matched normally, but are kept only if all ids in the component are null.
    Every input row is returned, and duplicate rows get the same result. ``block_shingles`` limits
    how many shingles a task compares at a time and does not affect the result.
    """
    grouped = _assign_components(docs, similarity, block_shingles)
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return grouped.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: MinHashSimilarity = MinHashSimilarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep one full row, with the smallest id, per cluster from :func:`group_near_duplicates`."""
    spark = docs.sparkSession
    is_canonical = F.col("row") == F.col("first_row")
    duplicate_keys = (
        _assign_components(docs, similarity, block_shingles)
        .groupBy("key")
        .agg(
            F.bool_or(is_canonical).alias("one_stays"),
            F.bool_and(is_canonical).alias("all_stay"),
        )
        .where(~F.col("all_stay"))
    )
    duplicate_keys = materialize(
        duplicate_keys, scratch_folder(spark, "near-duplicate-verdicts")
    )
    bloom = BloomFilter(
        duplicate_keys, F.col("key"), scratch_folder(spark, "near-duplicate-rows")
    )
    candidates, unmatched = bloom.split(docs, _row_key())

    deduped = candidates.groupBy(_row_key().alias("key")).agg(
        F.first(F.struct("*")).alias("row")
    )
    retained = deduped.join(
        duplicate_keys.where(~F.col("one_stays")), "key", "left_anti"
    )
    return unmatched.union(retained.select("row.*"))


def _row_key() -> Column:
    """Build a row key from the id and a hash of the text, since ids may be duplicated or null."""
    return F.concat_ws(":", "doc_id", F.xxhash64(text_or_empty()))


def _assign_components(
    docs: DataFrame, similarity: MinHashSimilarity, block_shingles: int
) -> DataFrame:
    with temporary_folder(docs.sparkSession, "minhash") as tmp_dir:
        texts = docs.select(
            F.col("doc_id").cast("long"), _row_key().alias("key"), "text"
        )
        rows = texts.mapInArrow(
            partial(_compute_signatures, similarity), _SIGNATURE_SCHEMA
        )
        has_words = F.col("n_shingles") > 0
        row_id = F.col("row")
        digest = F.when(has_words, F.col("digest")).otherwise(
            F.col("key").cast("binary")
        )
        rows = rows.withColumns(
            {"digest": digest, "row": F.monotonically_increasing_id()}
        )
        rows = materialize(rows, tmp_dir / "rows")

        node_ids = rows.groupBy("digest").agg(F.min(row_id).alias("node"))
        members = skew_join_aggregate(rows.drop("buckets"), node_ids, "digest").drop(
            "digest"
        )
        members = materialize(members, tmp_dir / "members")
        duplicates = members.where(row_id != F.col("node")).select(row_id)
        candidates, unmatched = BloomFilter(
            duplicates, row_id, tmp_dir / "copies"
        ).split(rows.where(has_words), row_id)
        nodes = unmatched.unionByName(candidates.join(duplicates, "row", "left_anti"))

        graph = _ConnectedComponents(texts, rows, similarity, block_shingles, tmp_dir)
        graph.confirm(
            _build_star_edges(nodes.withColumnRenamed("row", "node"), tmp_dir)
        )
        members = graph.labelled(members)
        canonical = F.min(F.struct(F.isnull("doc_id"), "doc_id", row_id))
        canonical_rows = members.groupBy("component").agg(
            canonical["doc_id"].alias("component_id"),
            canonical["row"].alias("first_row"),
        )
        grouped = skew_join_aggregate(members, canonical_rows, "component")
        return materialize(
            grouped, scratch_folder(docs.sparkSession, "near-duplicates")
        )


def _build_star_edges(nodes: DataFrame, tmp_dir: Location) -> DataFrame:
    """Return distinct edges from ``centre`` to ``node``, including a self-loop for each centre."""
    bucket = F.col("bucket")
    entries = nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    centres = entries.groupBy(bucket).agg(
        F.min("node").alias("centre"), F.count("*").alias("size")
    )
    centres = materialize(centres.where(F.col("size") > 1), tmp_dir / "centres")
    edges = BloomFilter(centres, bucket).keep(entries, bucket).join(centres, "bucket")
    return materialize(
        edges.select("centre", "node", "n_shingles").distinct(), tmp_dir / "stars"
    )


class _ConnectedComponents:
    """Track the connected components of the edges verified so far."""

    def __init__(
        self,
        texts: DataFrame,
        rows: DataFrame,
        similarity: MinHashSimilarity,
        block_shingles: int,
        tmp_dir: Location,
    ) -> None:
        self._texts = texts
        self._keys = rows.select(F.col("row").alias("node"), "key")
        self._similarity = similarity
        self._block_shingles = block_shingles
        self._tasks = shuffle_partitions(rows.sparkSession)
        self._places = (tmp_dir / f"step-{step}" for step in count())
        self._labels = self._keys.select(
            "node", F.col("node").alias("component")
        ).limit(0)

    def labelled(self, nodes: DataFrame) -> DataFrame:
        """Add the current ``component`` label for each ``node``."""
        joined = nodes.drop("component").join(self._labels, "node", "left")
        return joined.withColumn("component", F.coalesce("component", "node"))

    def confirm(self, stars: DataFrame) -> None:
        """Merge the components of all node pairs in a star that meet the similarity threshold."""
        if not stars.isEmpty():
            stars = self._link_around_centres(stars)
        if not stars.isEmpty():
            stars = self._link_around_centres(self._store(self._around_purest(stars)))
        if not stars.isEmpty():
            self._link(self._strays_by_blocks(stars))

    def _store(self, rows: DataFrame) -> DataFrame:
        return materialize(rows, next(self._places))

    def _with_texts(self, nodes: DataFrame) -> DataFrame:
        """Add each node's ``text``, which is cheaper to shuffle than its shingle set.

        Only these texts are retained, so the next call must use a subset of these nodes.
        """
        keyed = self._store(nodes.join(self._keys, "node"))
        key = F.col("key")
        self._texts = self._store(BloomFilter(keyed, key).keep(self._texts, key))
        texts = self._texts.groupBy(key).agg(F.first("text").alias("text"))
        # Force a sort-merge join: compressed near duplicates can look small enough to broadcast.
        return keyed.join(texts.hint("merge"), "key").drop("key")

    def _block_size(self, stars: DataFrame, num_blocks: float) -> float:
        """Choose a block size that targets ``num_blocks`` blocks, so no task is left idle."""
        target_size = stars.agg(F.sum(_weight())).first()[0] / num_blocks
        return min(max(target_size, _MIN_BLOCK_SHINGLES), self._block_shingles)

    def _link_around_centres(self, stars: DataFrame) -> DataFrame:
        """Split each star into blocks, replicate its centre to each, and match within blocks.

        Returns the stars that still span multiple blocks and multiple components.
        """
        num_blocks = F.ceil(
            F.sum(_weight()) / self._block_size(stars, self._tasks)
        ).alias("blocks")
        is_centre = F.col("node") == F.col("centre")
        block_ids = F.when(is_centre, _block_indices("blocks")).otherwise(
            F.array(_own("blocks"))
        )
        sized = skew_join_aggregate(
            self.labelled(stars), stars.groupBy("centre").agg(num_blocks), "centre"
        )
        flags = {"is_main": is_centre, "is_hub": F.lit(True)}
        self._link(sized.withColumn("block", F.explode(block_ids)).withColumns(flags))

        stars = self.labelled(stars)
        spans_components = F.min("component") < F.max("component")
        star_stats = stars.groupBy("centre").agg(
            num_blocks, spans_components.alias("is_mixed")
        )
        unresolved = star_stats.where(F.col("is_mixed") & (F.col("blocks") > 1))
        return self._store(
            skew_join_aggregate(stars, unresolved, "centre", "left_semi")
        )

    def _around_purest(self, stars: DataFrame) -> DataFrame:
        """Prune leaves that cannot match another component, and recentre on the lowest impurity.

        A set's impurity is the ratio of its shingles unique to its component to its shared ones.
        Two sets can meet a threshold t only if their impurities sum to at most (1 - t) / t.
        """
        nodes = self._with_texts(stars.select("node", "component").distinct())
        schema = "node bigint, component bigint, shingles array<bigint>"
        sets = self._store(
            nodes.mapInArrow(partial(_add_shingles, self._similarity), schema)
        )
        shingles = sets.select(
            "node", "component", F.explode("shingles").alias("shingle")
        )
        is_shared = (F.min("component") < F.max("component")).alias("is_shared")
        shared = shingles.groupBy("shingle").agg(is_shared).where("is_shared")
        counts = (
            skew_join_aggregate(shingles, shared, "shingle", "left_semi")
            .groupBy("node")
            .count()
        )
        impurity = F.col("n_shingles") / F.col("count") - 1
        stars = self._store(stars.join(counts, "node").withColumn("impurity", impurity))

        centres = stars.groupBy("centre").agg(
            F.min(F.struct("impurity", "node")).alias("purest")
        )
        max_impurity = 1 / self._similarity.threshold - 1 + 1e-9
        return (
            skew_join_aggregate(stars, centres, "centre")
            .where(F.col("impurity") + F.col("purest.impurity") <= max_impurity)
            .select(F.col("purest.node").alias("centre"), "node", "n_shingles")
            .distinct()
        )

    def _strays_by_blocks(self, stars: DataFrame) -> DataFrame:
        """Pair each block of leaves outside the largest component with every block of its star."""
        counts = stars.groupBy("centre", "component").count()
        largest = counts.groupBy("centre").agg(
            F.max(F.struct("count", "component")).alias("main")
        )
        stars = skew_join_aggregate(stars, largest, "centre")
        stars = stars.withColumn(
            "is_main", F.col("component") == F.col("main.component")
        )
        block_fraction = _weight() / self._block_size(stars, self._tasks**0.5)
        block_counts = stars.groupBy("centre").agg(
            F.ceil(F.sum(block_fraction)).alias("blocks"),
            F.ceil(F.sum(F.when(~F.col("is_main"), block_fraction))).alias(
                "stray_blocks"
            ),
        )
        stars = self._store(skew_join_aggregate(stars, block_counts, "centre"))
        unmatched = stars.where(~F.col("is_main")).withColumn(
            "leaves", F.explode(_block_indices("blocks"))
        )
        unmatched = unmatched.withColumns(
            {"strays": _own("stray_blocks"), "is_hub": F.lit(True)}
        )
        leaves = stars.withColumn("strays", F.explode(_block_indices("stray_blocks")))
        leaves = leaves.withColumns({"leaves": _own("blocks"), "is_hub": F.lit(False)})
        block_id = F.col("strays") * F.col("blocks") + F.col("leaves")
        return unmatched.unionByName(leaves).withColumn("block", block_id)

    def _link(self, blocks: DataFrame) -> None:
        edges = (
            self._with_texts(blocks)
            .select("centre", "block", "component", "is_main", "is_hub", "text")
            .repartition("centre", "block")
            .sortWithinPartitions("centre", "block", F.desc("is_main"))
            .mapInArrow(
                partial(_link_blocks, self._similarity), "one bigint, other bigint"
            )
        )
        edges = self._store(edges)
        if not edges.isEmpty():
            labels = connected_components(edges.union(self._labels), next(self._places))
            self._labels = self._store(labels)


def _weight() -> Column:
    """Return a node's size within a block, in shingles, including fixed overhead."""
    return F.col("n_shingles") + _NODE_OVERHEAD


def _block_indices(block_count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(block_count_col) - 1)


def _own(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(block_count_col))


def _iter_shingled_batches(
    similarity: MinHashSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for chunk in arrays.text_slices(batch["text"], _SLICE_BYTES):
            yield batch[chunk].drop_columns("text"), *similarity.shingle_sets(
                batch["text"][chunk]
            )


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), values.view(np.int64).ravel()
    )


def _compute_signatures(
    similarity: MinHashSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, shingles, offsets in _iter_shingled_batches(similarity, batches):
        digests = [
            xxhash.xxh3_128_digest(values)
            for values in np.split(shingles, offsets[1:-1])
        ]
        keys = similarity.band_keys(shingles, offsets)
        yield (
            batch.append_column("n_shingles", pa.array(np.diff(offsets)))
            .append_column("digest", pa.array(digests, pa.binary()))
            .append_column(
                "buckets",
                _to_list_array(keys, np.arange(len(offsets)) * similarity.bands),
            )
        )


def _add_shingles(
    similarity: MinHashSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, shingles, offsets in _iter_shingled_batches(similarity, batches):
        yield batch.append_column("shingles", _to_list_array(shingles, offsets))


def _link_blocks(
    similarity: MinHashSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_nodes() -> Iterator[tuple]:
        for batch, shingles, offsets in _iter_shingled_batches(similarity, batches):
            columns = (column.to_pylist() for column in batch.columns)
            yield from zip(*columns, np.split(shingles, offsets[1:-1]))

    def to_record_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"]
        )

    edges = []
    for _, block in groupby(iter_nodes(), key=itemgetter(0, 1)):
        _, _, *columns, sets = zip(*block)
        edges.extend(
            _spanning_edges(similarity, SetBlock(sets), *map(np.array, columns))
        )
        if len(edges) >= 2**16:
            yield to_record_batch(edges)
            edges = []
    yield to_record_batch(edges)


def _spanning_edges(
    similarity: MinHashSimilarity,
    sets: SetBlock,
    labels: np.ndarray,
    is_main: np.ndarray,
    is_hub: np.ndarray,
) -> Iterator[tuple[int, int]]:
    """Compare each hub with its whole block, and yield the edges that merge components.

    Main nodes must come first. A hub already in the main component is skipped, since every hub
    outside that component is still compared with it.
    """
    for hub in np.flatnonzero(is_hub):
        if hub > 0 and is_main[0] and labels[hub] == labels[0]:
            continue
        hub_label = labels[hub]
        matched = np.unique(
            labels[similarity.links(*sets.overlaps(hub)) & (labels != hub_label)]
        )
        if len(matched):
            labels[np.isin(labels, matched)] = hub_label
            yield from ((hub_label, label) for label in matched)
