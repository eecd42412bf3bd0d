"""Batch user models: coordinated activity detection, segmentation and next-event prediction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.clock import event_micros
from eventlens.functions.columns import skew_join_aggregate
from eventlens.functions.numbers import is_true
from eventlens.jobs.alerts import user_streak_scan
from eventlens.jobs.streak_history import select_known_user_events
from eventlens.operators.components import connected_components
from eventlens.operators.overlap import find_overlaps
from eventlens.operators.segments import fit_kmeans, nearest_centroid
from eventlens.operators.streaks import DEFAULT_THRESHOLD, reaches_threshold
from eventlens.operators.timeline import RunningAggregate, Timeline
from eventlens.sinks.versioned_table import VersionedTable
from eventlens.storage import Location, materialize, scratch_folder

_SHARES = ("abnormal_share", "alert_share")

# The next-event model caps streaks at this length and buckets each user's historical abnormal
# rate into this many bands. Together they bound the model size.
_STREAK_CAP = 5
_HISTORY_BANDS = 8
# Smoothing strength: the event count at which a band has the same weight as its streak-level prior.
_SHRINKAGE = 50
_HOLDOUT_MODULUS = 5


def lockstep_groups(events: DataFrame, min_shared: int = 3) -> DataFrame:
    """Find connected components of users sharing at least ``min_shared`` abnormal event times."""
    scratch = scratch_folder(events.sparkSession, "lockstep")
    abnormal = events.where("is_abnormal").dropna(subset=["user_id", "ts"])
    event_times = abnormal.select("user_id", event_micros(events, "ts")).toDF(
        "member", "mark"
    )
    overlaps = find_overlaps(event_times, min_shared, scratch)
    groups = connected_components(overlaps.edges, scratch).toDF("user_id", "group_id")
    group_sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    link_counts = overlaps.link_counts.withColumnRenamed("member", "user_id")
    enriched = skew_join_aggregate(
        groups.join(link_counts, "user_id"), group_sizes, "group_id"
    )
    return enriched.select("user_id", "group_id", "group_size", "link_count")


def behaviour_shares(
    events: DataFrame, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the fractions of each user's events that are abnormal and that trigger an alert."""
    return (
        user_streak_scan()(select_known_user_events(events))
        .groupBy("user_id")
        .agg(
            (F.count_if("is_abnormal") / F.count("*")).alias("abnormal_share"),
            (F.count_if(reaches_threshold(threshold)) / F.count("*")).alias(
                "alert_share"
            ),
        )
    )


def segment_users(events: DataFrame, output: Location, count: int = 4) -> DataFrame:
    """Cluster users into k-means segments, numbered by ascending abnormality, and save the model.

    The model stores each segment's feature ``mean`` and the centroid (``centre``) used to assign
    its users. The two differ slightly because fitting stops once very few assignments would change.
    """
    users = materialize(
        behaviour_shares(events), scratch_folder(events.sparkSession, "shares")
    )
    centroids = fit_kmeans(users, _SHARES, count)
    assigned = users.withColumn("segment", nearest_centroid(_SHARES, centroids))
    centroid_array = F.array(*(F.lit(list(c)) for c in centroids)).cast(
        "array<array<double>>"
    )
    means = assigned.groupBy("segment").agg(F.array(*map(F.avg, _SHARES)).alias("mean"))
    VersionedTable(output).replace(
        means.withColumn("centre", centroid_array[F.col("segment")])
    )
    return assigned


def assign_segments(users: DataFrame, model: Location) -> DataFrame:
    """Assign each :func:`behaviour_shares` row the ``segment`` of its nearest saved centroid."""
    centroids = [
        tuple(row.centre) for row in sorted(VersionedTable(model).read().collect())
    ]
    return users.withColumn("segment", nearest_centroid(_SHARES, centroids))


def build_next_event_examples(events: DataFrame) -> DataFrame:
    """Build each event's features from its user's prior events only; ``label`` is its own flag."""
    label = is_true(F.col("is_abnormal"))
    history = Timeline.of(
        select_known_user_events(events), ["user_id"], ["seq"], merge_copies=True
    ).running(
        position=RunningAggregate.count(),
        abnormal_count=RunningAggregate.count(label),
        streak=RunningAggregate.count(label, restart=~label).with_previous(
            "prior_streak"
        ),
    )
    prior_abnormal_count = F.col("abnormal_count") - label.cast("long")
    prior_abnormal_rate = (prior_abnormal_count + 1) / (F.col("position") + 1)
    return history.new_rows().select(
        "seq",
        "user_id",
        "position",
        F.coalesce("prior_streak", F.lit(0)).alias("prior_streak"),
        F.floor(prior_abnormal_rate * _HISTORY_BANDS).alias("history_band"),
        label.alias("label"),
    )


def train_next_event_model(examples: DataFrame, model: Location) -> None:
    """Save the abnormal rate per streak and history band, smoothed towards the per-streak rate."""
    band_counts = examples.groupBy(_capped_streak(), "history_band").agg(
        F.count("*").alias("events"), F.count_if("label").alias("abnormal")
    )
    per_streak = band_counts.groupBy("capped_streak").agg(
        ((F.sum("abnormal") + 1) / (F.sum("events") + 2)).alias("streak_rate"),
        F.collect_list(F.struct("history_band", F.struct("abnormal", "events"))).alias(
            "bands"
        ),
    )
    band_rates = F.transform_values(
        F.map_from_entries("bands"),
        lambda _, counts: (counts.abnormal + _SHRINKAGE * F.col("streak_rate"))
        / (counts.events + _SHRINKAGE),
    )
    VersionedTable(model).replace(
        per_streak.withColumn("band_rates", band_rates).drop("bands")
    )


def score_next_events(examples: DataFrame, model: Location) -> DataFrame:
    """Add the saved model's ``probability`` that each example is abnormal."""
    rates = F.broadcast(VersionedTable(model).read())
    probability = F.coalesce(
        F.try_element_at("band_rates", "history_band"), "streak_rate", F.lit(0.5)
    )
    joined = examples.select("*", _capped_streak()).join(rates, "capped_streak", "left")
    return joined.select(*examples.columns, probability.alias("probability"))


def evaluate_next_event_model(events: DataFrame, output: Location) -> DataFrame:
    """Hold out the last 20% of each user's events, train on the rest and score the holdout set."""
    scratch = scratch_folder(events.sparkSession, "examples")
    examples = materialize(build_next_event_examples(events), scratch)
    event_count = F.max("position")
    train_cutoff = event_count - F.call_function(
        "div", event_count, F.lit(_HOLDOUT_MODULUS)
    )
    cutoffs = examples.groupBy("user_id").agg(train_cutoff.alias("last_trained"))
    with_cutoff = skew_join_aggregate(examples, cutoffs, "user_id")
    is_held_out = F.col("position") > F.col("last_trained")
    train_next_event_model(with_cutoff.where(~is_held_out), output)
    scored = score_next_events(with_cutoff.where(is_held_out), output)
    return scored.select("seq", "user_id", "prior_streak", "label", "probability")


def _capped_streak() -> Column:
    return F.least("prior_streak", F.lit(_STREAK_CAP)).alias("capped_streak")
