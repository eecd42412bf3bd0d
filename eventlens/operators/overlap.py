"""Skew-tolerant set overlap join: link members that share at least a given number of features.

A self-join on a feature (the ``mark`` column) is quadratic in its frequency (the ``crowd``
column), so features are handled by frequency:

* A *rare* feature has few members, so it generates a bounded number of pairs per member.
* Members with identical *frequent* features form an equivalence class and are processed as one.
  Two classes that share ``n`` features also share one outside the ``n - 1`` most frequent features
  of either (the prefix filter of Chaudhuri et al., ICDE 2006), so those are never joined on.
* Where it is cheaper, classes sharing a remaining feature are paired only if they share a second.

Every step is exact; no link is missed. Individual links are never materialized: each task reduces
the ones it finds to a spanning forest and a count per member.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.custom.partitions import map_partitions
from eventlens.functions.columns import skew_join_aggregate
from eventlens.functions.numbers import is_true
from eventlens.operators.ranking import top_n_per_group
from eventlens.storage import Location, materialize

MAX_RARE_FEATURE_MEMBERS = 16
# A task flushes and resets its union-find forest once it reaches this many members.
_MAX_FOREST_MEMBERS = 500_000
_SIZED_PAIR_COLUMNS = ("first", "second", "first_size", "second_size")


@dataclass(frozen=True)
class Overlaps:
    """``edges`` has the same connectivity as the full set of links, but may be far smaller.
    ``link_counts`` has each linked ``member`` with its exact ``link_count``. ``compared`` is an
    unmaterialized DataFrame of the candidate class pairs whose features were compared.
    """

    edges: DataFrame
    link_counts: DataFrame
    compared: DataFrame | None = None


def find_overlaps(
    features: DataFrame,
    min_shared: int,
    scratch: Location,
    max_rare_members: int = MAX_RARE_FEATURE_MEMBERS,
) -> Overlaps:
    """Link members sharing at least ``min_shared`` features, given (``member``, ``mark``) rows."""
    features = features.select("member", "mark").distinct()
    frequencies = (
        features.groupBy("mark")
        .agg(F.count("*").alias("crowd"))
        .where(F.col("crowd") > 1)
    )
    shared_features = materialize(
        skew_join_aggregate(features, frequencies, "mark"), scratch / "shared-marks"
    )
    frequent_features = shared_features.where(F.col("crowd") > max_rare_members)
    rare_pairs = (
        _self_join_on_feature(shared_features.where(F.col("crowd") <= max_rare_members))
        .groupBy("first", "second")
        .agg(F.count("*").alias("quiet_shared"))
    )
    if frequent_features.isEmpty():
        matches = rare_pairs.where(F.col("quiet_shared") >= min_shared).select(
            "first", "second"
        )
        links = materialize(
            _reduce_links_per_partition(matches.withColumns(_singleton_sizes())),
            scratch / "links",
        )
        return Overlaps(links.select("member", "root"), _sum_link_counts(links))
    return _find_overlaps_with_frequent_features(
        rare_pairs, frequent_features, min_shared, scratch
    )


def _find_overlaps_with_frequent_features(
    rare_pairs: DataFrame,
    frequent_features: DataFrame,
    min_shared: int,
    scratch: Location,
) -> Overlaps:
    members = materialize(
        _assign_equivalence_classes(frequent_features), scratch / "classes"
    )
    classes = members.where(F.col("member") == F.col("leader")).drop("leader")
    class_features = materialize(
        frequent_features.join(classes, "member"), scratch / "class-marks"
    )

    # Links that meet the threshold on frequent features alone apply to entire classes.
    eligible_features = class_features.where(F.col("mark_count") >= min_shared)
    candidates = _find_candidate_pairs(eligible_features, min_shared, scratch)
    shared_counts = _count_shared_features(candidates, classes, class_features)
    class_links = _reduce_links_per_partition(
        shared_counts.where(F.col("crowded_shared") >= min_shared)
    )
    class_links = materialize(class_links, scratch / "class-links")
    matches = _find_links_needing_rare_features(
        rare_pairs, members, classes, class_features, min_shared
    )
    links = materialize(
        _reduce_links_per_partition(matches.withColumns(_singleton_sizes())),
        scratch / "links",
    )

    eligible_members = members.where(F.col("mark_count") >= min_shared)
    class_link_counts = class_links.groupBy(F.col("member").alias("leader")).agg(
        F.sum("links").alias("links")
    )
    member_link_counts = skew_join_aggregate(
        eligible_members, class_link_counts, "leader", "left"
    ).select(
        "member", "leader", F.col("class_size") - 1 + F.coalesce("links", F.lit(0))
    )
    edges = (
        links.union(class_links)
        .drop("links")
        .union(eligible_members.select("member", "leader"))
    )
    return Overlaps(
        edges, _sum_link_counts(links.union(member_link_counts)), candidates
    )


def _assign_equivalence_classes(frequent_features: DataFrame) -> DataFrame:
    """Add each member's class representative (``leader``), ``class_size`` and ``mark_count``."""
    # Aggregate a 128-bit fingerprint of the feature set to avoid collecting the set itself.
    digest = F.sha2(F.col("mark").cast("string"), 256)
    hash_halves = [
        F.bit_xor(F.xxhash64(F.substring(digest, start, 32))) for start in (1, 33)
    ]
    fingerprints = frequent_features.groupBy("member").agg(
        F.count("*").alias("mark_count"), F.array(*hash_halves).alias("fingerprint")
    )
    classes = fingerprints.groupBy("fingerprint").agg(
        F.min("member").alias("leader"), F.count("*").alias("class_size")
    )
    return skew_join_aggregate(fingerprints, classes, "fingerprint").drop("fingerprint")


def _find_candidate_pairs(
    features: DataFrame, min_shared: int, scratch: Location
) -> DataFrame:
    """Return a superset of the class pairs that share at least ``min_shared`` features."""
    if min_shared == 1:
        return _self_join_on_feature(features).distinct()
    prefixes = materialize(
        _drop_most_frequent_features(features, min_shared - 1), scratch / "probes"
    )

    # Enumerate a class's own features instead of the feature's members, unless there are more.
    has_few_features = F.col("mark_count") <= F.col("crowd")
    other_features = features.select(
        "member", F.col("mark").alias("other"), F.col("crowd").alias("its_crowd")
    )
    feature_pairs = (
        prefixes.where(has_few_features)
        .join(other_features, "member")
        .where(
            (F.col("its_crowd") >= F.col("crowd")) & (F.col("other") != F.col("mark"))
        )
        .select("member", "mark", "other", "crowd")
    )
    feature_pairs = materialize(feature_pairs, scratch / "couples")
    # A two-feature join key is no cheaper if the same classes match again on every other feature.
    join_strategy = (
        feature_pairs.groupBy("mark", "crowd", "other")
        .count()
        .groupBy("mark", "crowd")
        .agg(F.sum(F.pow("count", 2) - F.col("count")).alias("meetings"))
        .select("mark", (F.col("meetings") < F.pow("crowd", 2)).alias("is_parted"))
    )
    join_strategy = materialize(join_strategy, scratch / "parted")

    composite_keys = feature_pairs.join(join_strategy.where("is_parted"), "mark")
    two_feature_matches = _self_join_on_feature(
        composite_keys.withColumn("mark", F.struct("mark", "other"))
    )
    remaining_df = prefixes.join(join_strategy, "mark", "left").where(
        ~(has_few_features & is_true(F.col("is_parted")))
    )
    joined_df = remaining_df.join(
        prefixes.select("mark", F.col("member").alias("partner")), "mark"
    )
    one_feature_matches = joined_df.where(F.col("member") != F.col("partner")).select(
        F.least("member", "partner"), F.greatest("member", "partner")
    )
    return two_feature_matches.union(one_feature_matches).distinct()


def _drop_most_frequent_features(features: DataFrame, n: int) -> DataFrame:
    most_frequent = top_n_per_group(features, ["member"], [F.desc("crowd"), "mark"], n)
    return features.join(
        most_frequent.select("member", "mark"), ["member", "mark"], "left_anti"
    )


def _find_links_needing_rare_features(
    rare_pairs: DataFrame,
    members: DataFrame,
    classes: DataFrame,
    class_features: DataFrame,
    min_shared: int,
) -> DataFrame:
    """Return the pairs that reach ``min_shared`` in total, but not on frequent features alone."""
    pairs = rare_pairs
    for side in ("first", "second"):
        leaders = members.select(
            F.col("member").alias(side), F.col("leader").alias(f"{side}_leader")
        )
        pairs = pairs.join(leaders, side, "left")
    # A member without frequent features represents itself, which avoids null join keys below.
    leader_cols = {
        f"{side}_leader": F.coalesce(f"{side}_leader", side)
        for side in ("first", "second")
    }
    pairs = pairs.withColumns(leader_cols)
    class_pairs = pairs.select(*leader_cols).distinct().toDF("first", "second")
    shared_counts = _count_shared_features(class_pairs, classes, class_features).drop(
        "first_size", "second_size"
    )
    shared_counts = shared_counts.toDF(*leader_cols, "crowded_shared")
    num_frequent = F.coalesce("crowded_shared", F.lit(0))
    return (
        pairs.join(shared_counts, list(leader_cols), "left")
        .where(
            (num_frequent < min_shared)
            & (num_frequent + F.col("quiet_shared") >= min_shared)
        )
        .select("first", "second")
    )


def _count_shared_features(
    pairs: DataFrame, classes: DataFrame, class_features: DataFrame
) -> DataFrame:
    """Count each class pair's shared features by probing the larger set with the smaller one."""
    for side in ("first", "second"):
        counts = classes.select("member", "mark_count", "class_size")
        pairs = pairs.join(counts.toDF(side, f"{side}_marks", f"{side}_size"), side)
    first_is_smaller = F.col("first_marks") <= F.col("second_marks")
    ordered_pairs = pairs.select(
        *_SIZED_PAIR_COLUMNS,
        F.when(first_is_smaller, F.col("first"))
        .otherwise(F.col("second"))
        .alias("poorer"),
        F.when(first_is_smaller, F.col("second"))
        .otherwise(F.col("first"))
        .alias("richer"),
    )
    features = class_features.select("member", "mark")
    return (
        ordered_pairs.join(features.toDF("poorer", "mark"), "poorer")
        .join(features.toDF("richer", "mark"), ["richer", "mark"], "left_semi")
        .groupBy(*_SIZED_PAIR_COLUMNS)
        .agg(F.count("*").alias("crowded_shared"))
    )


def _self_join_on_feature(features: DataFrame) -> DataFrame:
    left_df = features.select("mark", F.col("member").alias("first"))
    right_df = features.select("mark", F.col("member").alias("second"))
    return (
        left_df.join(right_df, "mark")
        .where(F.col("first") < F.col("second"))
        .drop("mark")
    )


def _singleton_sizes() -> dict[str, Column]:
    return dict.fromkeys(("first_size", "second_size"), F.lit(1).cast("long"))


def _reduce_links_per_partition(links: DataFrame) -> DataFrame:
    """Reduce each partition to rows of ``member``, union-find ``root`` and ``links`` count."""
    schema = (
        links.select("first", "second", "first_size")
        .toDF("member", "root", "links")
        .schema
    )
    return map_partitions(links.select(*_SIZED_PAIR_COLUMNS), _union_find, schema)


def _union_find(links: Iterator[tuple]) -> Iterator[tuple]:
    parents, counts = {}, Counter()

    def find_root(member: object) -> object:
        while (parent := parents.setdefault(member, member)) != member:
            parents[member] = parents[parent]
            member = parents[member]
        return member

    for first, second, first_size, second_size in links:
        parents[find_root(second)] = find_root(first)
        counts[first] += second_size
        counts[second] += first_size
        if len(counts) >= _MAX_FOREST_MEMBERS:
            yield from (
                (member, find_root(member), count) for member, count in counts.items()
            )
            parents, counts = {}, Counter()
    yield from ((member, find_root(member), count) for member, count in counts.items())


def _sum_link_counts(partial_counts: DataFrame) -> DataFrame:
    totals = partial_counts.groupBy("member").agg(F.sum("links").alias("link_count"))
    return totals.where(F.col("link_count") > 0)
