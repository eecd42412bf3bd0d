"""Heuristic quality rules, run as a cascade that short-circuits on the first rejection.

Each rule's cost and rejection rate are profiled on a sample. Running the rules in descending order
of rejections per second minimises the expected cost if they are independent (Hellerstein and
Stonebraker, 1993). The sample only determines the order: the same rules apply to every document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import unique_column_name
from eventlens.llm.documents import WORD, ascii_words, evaluate_once, text_or_empty

# Markup and filler characters that are rare in prose.
_SYMBOL = r"[#*$%&|<>]"
# Boilerplate left over from web pages.
_PLACEHOLDERS = ("lorem ipsum", "Lorem ipsum", "enable JavaScript")
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class Rule:
    """A named predicate that is true for documents to reject. Null is treated as false."""

    name: str
    rejects: Column


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and cost in nanoseconds per document, measured on a sample."""

    rule: Rule
    rejection_rate: float
    cost: float

    @property
    def merit(self) -> float:
        """Rejections per nanosecond."""
        return self.rejection_rate / max(self.cost, 1.0)


def text_metrics(text: Column, words: Column | None = None) -> dict[str, Column]:
    """Build the metric columns used by the standard rules. Pass ``words`` if already computed.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` the words covered by any trigram that occurs
    more than once in the text.
    """
    words = ascii_words(text) if words is None else words
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_dup_lines": evaluate_once(_non_blank_lines(text), _count_duplicates),
        "n_repeat_words": evaluate_once(words, _repeated_words),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def with_text_metrics(docs: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Add the :func:`text_metrics` columns, and also return them by name for use in rules."""
    words_col = unique_column_name(docs, "words")
    metrics = text_metrics(text_or_empty(), F.col(words_col))
    metrics_df = (
        docs.withColumn(words_col, ascii_words(text_or_empty()))
        .withColumns(metrics)
        .drop(words_col)
    )
    return metrics_df, {name: F.col(name) for name in metrics}


def base_rules(metrics: Mapping[str, Column]) -> list[Rule]:
    """Return rules that reject texts with fewer than 50 words or over 50% repeated words."""
    n_words = metrics["n_words"]
    return [
        Rule("too_short", n_words < 50),
        Rule("repeated_phrases", 2 * metrics["n_repeat_words"] > n_words),
    ]


def standard_rules(metrics: Mapping[str, Column] | None = None) -> list[Rule]:
    """Return the base rules plus prose heuristics for any space-delimited language.

    Without ``metrics``, each rule computes its own, and only for the documents that reach it.
    """
    text = text_or_empty()
    metrics = metrics or text_metrics(text)
    mean_word_length = F.try_divide(metrics["word_chars"], metrics["n_words"])
    return [
        *base_rules(metrics),
        Rule("many_symbols", 4 * metrics["n_symbols"] > metrics["n_words"]),
        Rule("odd_word_length", ~mean_word_length.between(2, 15)),
        Rule(
            "repeated_lines",
            2 * metrics["n_dup_lines"] > F.size(_non_blank_lines(text)),
        ),
        Rule(
            "mostly_digits",
            2 * F.regexp_count(text, F.lit("[0-9]")) > metrics["word_chars"],
        ),
        Rule("placeholder", reduce(or_, map(text.contains, _PLACEHOLDERS))),
    ]


def estimate_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int = 2000
) -> list[RuleEstimate]:
    """Profile each rule on up to ``sample_rows`` documents and return estimates in execution order.

    Each evaluation is timed on the executor, which excludes scan and scheduling overhead.
    Rules that reject nothing come last, in ascending order of cost.
    """
    if not rules:
        return []
    stride = max(1, ceil(docs.count() / sample_rows))
    sample_df = docs.where(F.rand(seed=0) * stride < 1).limit(sample_rows).persist()
    try:
        profiles = (
            _profile_rule(sample_df, rule_index, rule)
            for rule_index, rule in enumerate(rules)
        )
        means_df = (
            reduce(DataFrame.union, profiles).groupBy("rule").avg("rejected", "nanos")
        )
        stats_by_rule = {rule_index: stats for rule_index, *stats in means_df.collect()}
    finally:
        sample_df.unpersist()
    estimates = [
        RuleEstimate(rule, *stats_by_rule.get(i, (0.0, 0.0)))
        for i, rule in enumerate(rules)
    ]
    return sorted(estimates, key=lambda estimate: (-estimate.merit, estimate.cost))


def first_rejection(rules: Sequence[Rule]) -> Column:
    """Return the name of the first rule that rejects a row, or null. Later rules are skipped."""
    rejections = [F.when(rule.rejects, rule.name) for rule in rules]
    return F.coalesce(*rejections, F.lit(None).cast("string"))


def apply_cascade(
    docs: DataFrame, rules: Sequence[Rule] | None = None, sample_rows: int = 2000
) -> DataFrame:
    """Add ``kept`` and ``rejected_by``, running the rules in their estimated optimal order.

    ``kept`` is independent of rule order. If several rules reject a document, ``rejected_by``
    depends on the profiled order and may differ between runs. Rows are evaluated independently,
    regardless of id, and the standard rules reject null and empty texts as too short.
    """
    estimates = estimate_rules(
        docs, standard_rules() if rules is None else rules, sample_rows
    )
    evaluated_df = docs.withColumn(
        "rejected_by", first_rejection([estimate.rule for estimate in estimates])
    )
    return evaluated_df.withColumn("kept", F.col("rejected_by").isNull())


def _profile_rule(sample_df: DataFrame, rule_index: int, rule: Rule) -> DataFrame:
    def nano_time() -> Column:
        return F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

    # Array elements are evaluated in order, so the rule runs between the two clock reads.
    trial = F.array(nano_time(), F.when(rule.rejects, 1).otherwise(0), nano_time())
    start, rejected, end = (F.col("trial")[i] for i in range(3))
    return sample_df.select(trial.alias("trial")).select(
        F.lit(rule_index).alias("rule"),
        rejected.alias("rejected"),
        (end - start).alias("nanos"),
    )


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Only candidates with matching hashes are compared as text."""

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def resolve_ngram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("text"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    starts = F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS)
    packed_keys = F.transform(
        starts, lambda start: F.shiftleft(F.xxhash64(*ngram_at(start)), 31) + start
    )
    candidates = _keep_duplicates(
        packed_keys, lambda packed_key: F.shiftright(packed_key, 31)
    )
    duplicates = _keep_duplicates(
        F.transform(candidates, resolve_ngram), lambda ngram: ngram["text"]
    )
    count = evaluate_once(F.sort_array(duplicates["start"]), count_covered_words)
    return F.when(F.size(words) > _WINDOW_WORDS, count).otherwise(0)


def _keep_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the items whose key occurs more than once. Items must sort by their key first."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        )

    return evaluate_once(F.sort_array(items), keep_adjacent_duplicates)
