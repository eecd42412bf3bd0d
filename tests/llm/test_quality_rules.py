"""Tests for text metrics against a pure-Python reference, and for cascade rule ordering."""

import random
from collections import Counter

from pyspark.sql import functions as F

from eventlens.llm import queries
from eventlens.llm.quality_rules import (
    Rule,
    apply_cascade,
    estimate_rules,
    first_rejection,
    standard_rules,
    with_text_metrics,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    assert_jvm_only_plan,
    documents,
    create_edge_case_documents,
    generate_text,
    words_of,
)
from tests.support import assert_matches_sql, assert_same_rows, rows_of


def compute_quality_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_python_reference(spark):
    rng, fragments = random.Random(1), [
        "a",
        "b",
        "ab",
        "🙂",
        "#",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\xa0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(200)]
    texts += [
        "a a a",
        "a a a a",
        "a bc d ab c d",
        "x\n \n \nx\r\nx",
        *(row[1] for row in EDGE_CASE_ROWS),
    ]
    metrics_df, metric_cols = with_text_metrics(documents(spark, texts))
    expected = [
        (doc_id, *compute_quality_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(metrics_df.select("doc_id", *metric_cols), expected)


def test_query_matches_reference_sql(spark, larger_tables):
    result_df = queries.quality_rule_cascade(spark, larger_tables)
    assert_matches_sql(result_df, queries.RULE_RESULTS_SQL, larger_tables)
    assert_jvm_only_plan(result_df)


def test_each_standard_rule_rejects_matching_low_quality_text(spark):
    clean_text = generate_text(100, 0)
    texts_by_rule = {
        None: clean_text,
        "too_short": generate_text(49, 0),
        "repeated_phrases": f"{generate_text(20, 1)} " * 4,
        "many_symbols": clean_text.replace(" ", "## "),
        "odd_word_length": clean_text.replace(" ", "-" * 20 + " "),
        "repeated_lines": clean_text + "".join(f"\n{line}" for line in "abcacbba"),
        "mostly_digits": " ".join(map(str, range(1000, 1100))),
        "placeholder": f"Lorem ipsum {clean_text}",
    }
    result_df = documents(spark, texts_by_rule.values()).select(
        "doc_id", first_rejection(standard_rules())
    )
    assert_same_rows(result_df, enumerate(texts_by_rule))


def test_rules_are_ordered_by_rejections_per_cost(spark):
    is_even = F.col("doc_id") % 2 == 0
    slow_predicate = (
        F.length(F.sha2(F.repeat(F.col("doc_id").cast("string"), 200_000), 512)) > 0
    )
    rules = [
        Rule("idle", F.lit(None).cast("boolean")),
        Rule("costly", slow_predicate & is_even),
    ]
    estimates = estimate_rules(
        spark.range(600).toDF("doc_id"), [*rules, Rule("cheap", is_even)]
    )
    assert [estimate.rule.name for estimate in estimates] == ["cheap", "costly", "idle"]
    assert [estimate.rejection_rate for estimate in estimates] == [0.5, 0.5, 0.0]


def test_cascade_short_circuits_on_first_rejection(spark):
    raises_on_small_id = F.when(F.col("id") < 2, F.raise_error("reached")).otherwise(
        F.col("id") == 2
    )
    rules = [Rule("small", F.col("id") < 2), Rule("later", raises_on_small_id)]
    result_df = spark.range(4).select(first_rejection(rules))
    assert rows_of(result_df) == [("small",), ("small",), ("later",), (None,)]


def test_handles_edge_case_rows_and_empty_input(spark):
    result_df = apply_cascade(create_edge_case_documents(spark))
    expected = [(row[0], len(words_of(row[1])) >= 50) for row in EDGE_CASE_ROWS]
    assert_same_rows(result_df.select("doc_id", "kept"), expected)
    assert_extra_columns_preserved(result_df, "kept", "rejected_by")
    assert apply_cascade(documents(spark, [])).isEmpty()
