"""Word count jobs: batch counts, streaming counts, changelogs and bounded-state heavy hitters.

Text is tokenized on Unicode whitespace, and words are compared without normalisation.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import union_by_name, with_column_once
from eventlens.functions.text import format_count_line, parse_count_line, words
from eventlens.operators.changelog import (
    change_record,
    change_record_schema,
    to_changes,
)
from eventlens.operators.frequent_items import prune_counters
from eventlens.operators.ranking import top_n_per_group
from eventlens.operators.running import running_totals
from eventlens.operators.timeline import RunningAggregate
from eventlens.sinks.versioned_table import VersionedTable
from eventlens.storage import Location
from eventlens.streaming.progress import DeliveryMetadataStore
from eventlens.streaming.run import Delivery, StreamRun
from eventlens.streaming.state import ScanState

_COUNT_SCHEMA = "word string, count bigint"


def count_words(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Return each ``word`` in a text column with its ``word_count``."""
    occurrences = lines.select(F.explode(words(F.col(text_col))).alias("word"))
    return occurrences.groupBy("word").agg(F.count("*").alias("word_count"))


def count_text_files(
    source: Location, output: Location, lines_per_file: int = 1_000_000
) -> DataFrame:
    """Count words in a folder of text files and write ``(word,count)`` lines to a new folder."""
    counts = count_words(source.spark.read.text(source.path), "value")
    lines = counts.select(format_count_line(F.col("word"), F.col("word_count")))
    lines.write.option("maxRecordsPerFile", lines_per_file).text(output.path)
    written = output.spark.read.text(output.path)
    return written.select(*parse_count_line(F.col("value"))).toDF("word", "word_count")


def publish_count_changes(lines: DataFrame, run: StreamRun) -> DataFrame:
    """Append a JSON change record for each word count that a micro-batch updates.

    Returns the counts rebuilt from the changelog alone, as a downstream consumer would see them.
    """
    totals = VersionedTable(run.state("counts"), ["word"])

    def process_batch(batch: Delivery) -> None:
        deltas = count_words(batch.rows).withColumn("added", F.col("word_count"))
        revision = totals.revise(batch.number, deltas)
        sums = [F.sum(name).alias(name) for name in ("word_count", "added")]
        counts = batch.cache(
            union_by_name(deltas, revision.stored).groupBy("word").agg(*sums)
        )
        batch.alongside(revision.commit, counts.drop("added"))
        changes = _count_changes(
            counts.dropna(), [], F.col("word_count"), F.col("added")
        )
        records = changes.select(change_record(F.struct("word", "count")))
        run.log("changes", "text").append(records, batch.number)

    run.for_each_delivery(lines, process_batch)
    records = run.log("changes", "json").read(change_record_schema(_COUNT_SCHEMA))
    sign = F.when(F.col("type") == "DELETE", -1).otherwise(1)
    return (
        records.select("type", F.inline("data"))
        .groupBy("word")
        .agg(
            F.sum(sign * F.col("count")).alias("word_count"),
            F.sum(sign).alias("live_records"),
        )
    )


def write_running_counts(
    draws: DataFrame, word_list: DataFrame, run: StreamRun
) -> DataFrame:
    """Append each draw's running count as a ``(word,count)`` line and as a table row with seq."""
    table = run.log("running_counts")

    def write_batch(counts: DataFrame, batch: Delivery) -> None:
        lines = counts.select(format_count_line(F.col("word"), F.col("running_count")))
        batch.alongside(run.log("lines", "text").append, lines, batch.number)
        table.append(counts, batch.number)

    _count_draws(draws, word_list, run, write_batch)
    return table.read("seq bigint, word string, running_count bigint")


def publish_draw_changes(
    draws: DataFrame, word_list: DataFrame, run: StreamRun
) -> DataFrame:
    """Append a JSON change record for each increment of a drawn word's running count."""

    def write_batch(counts: DataFrame, batch: Delivery) -> None:
        changes = _count_changes(counts, ["seq"], F.col("running_count"), F.lit(1))
        records = changes.select(change_record(F.struct("word", "count"), "seq", "op"))
        run.log("changes", "text").append(records, batch.number)

    _count_draws(draws, word_list, run, write_batch)
    schema = change_record_schema(_COUNT_SCHEMA, "seq bigint", "op string")
    records = (
        run.log("changes", "json")
        .read(schema)
        .select("seq", "op", F.inline("data"), "type")
    )
    return records.withColumnsRenamed({"count": "word_count", "type": "change_type"})


def track_frequent_words(
    lines: DataFrame, run: StreamRun, one_in: int = 1000
) -> DataFrame:
    """Report every word with a relative frequency of at least ``1 / one_in``.

    State is limited to ``4 * one_in`` counters. Regardless of input order, counts are never
    overestimated, and are underestimated by less than a quarter of the reporting threshold.
    """
    sketch = VersionedTable(
        run.state("counters"), schema="word string, word_count bigint"
    )
    totals = DeliveryMetadataStore(run.state("totals"))

    def process_batch(batch: Delivery) -> None:
        deltas = count_words(batch.rows).withColumn("added", F.col("word_count"))
        grouped = union_by_name(deltas, sketch.read_before(batch.number)).groupBy(
            "word"
        )
        counters = batch.cache(
            grouped.agg(*(F.sum(c).alias(c) for c in ("word_count", "added")))
        )
        batch_total = counters.agg(F.sum("added")).first()[0] or 0
        pruned = prune_counters(
            counters.drop("added"), "word_count", capacity=4 * one_in
        )
        sketch.replace(pruned.counters, batch.number)
        total, max_error = totals.before(batch.number, default=(0, 0))
        totals.save(batch.number, (total + batch_total, max_error + pruned.deducted))

    run.for_each_delivery(lines.select("line"), process_batch)
    total, max_error = totals.before(sketch.next_version(), default=(0, 0))
    frequent = sketch.read().where(
        F.col("word_count") + max_error >= math.ceil(total / one_in)
    )
    total_words = F.lit(total).cast("long")
    return frequent.toDF("word", "estimated_count").withColumn(
        "total_words", total_words
    )


def top_words(documents: DataFrame, count: int = 20) -> DataFrame:
    """Return the most frequent words per language, with their document frequencies."""
    # Append each document's distinct words to its tokens to avoid a shuffle by document.
    tokens = with_column_once(
        documents.select("lang", "text"), "words", words(F.col("text"))
    )
    exploded = tokens.select(
        "lang",
        F.size("words").alias("length"),
        F.posexplode(F.concat("words", F.array_distinct("words"))).alias(
            "index", "word"
        ),
    )
    is_occurrence = F.col("index") < F.col("length")
    counts = exploded.groupBy("lang", "word").agg(
        F.count_if(is_occurrence).alias("word_count"),
        F.count_if(~is_occurrence).alias("doc_count"),
    )
    top = top_n_per_group(counts, ["lang"], [F.desc("word_count"), "word"], count)
    return top.select("lang", "place", "word", "word_count", "doc_count")


def _count_draws(
    draws: DataFrame,
    word_list: DataFrame,
    run: StreamRun,
    write_batch: Callable[[DataFrame, Delivery], None],
) -> None:
    """Join draws to their words, quarantine unmatched ids and write each batch's running counts."""
    scan = running_totals(["word"], ["seq"], running_count=RunningAggregate.count())
    state = ScanState(run.state("counts"), scan)

    def process_batch(batch: Delivery) -> None:
        is_matched = F.col("word").isNotNull()
        unmatched = batch.rows.where(~is_matched).select("seq", "word_id")
        run.set_aside(batch, unmatched, batch.counter(~is_matched))
        matched = batch.rows.where(is_matched).select("seq", "word")
        write_batch(state.advance(batch, matched), batch)

    run.for_each_delivery(draws.join(word_list, "word_id", "left"), process_batch)


def _count_changes(
    counts: DataFrame, keep_cols: list[str], count: Column, delta: Column
) -> DataFrame:
    previous = F.when(count > delta, F.struct("word", (count - delta).alias("count")))
    return to_changes(
        counts, keep_cols, previous, F.struct("word", count.alias("count"))
    )
