"""Per-stage and end-to-end tests for the corpus pipeline."""

import re
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from eventlens import llm
from eventlens.llm.__main__ import main
from eventlens.llm.documents import read_documents
from eventlens.storage import materialize
from tests.llm.support import documents, lower, create_edge_case_documents, words_of
from tests.llm.test_near_dedup import brute_force_near_dedup
from tests.support import assert_same_rows, rows_of, read_table_rows


def test_each_stage_transforms_previous_stage_output(spark, tables, folder):
    results = [read_documents(spark, tables)]
    for name, stage in corpus_pipeline.STAGES:
        assert results[-1].dtypes == results[0].dtypes
        results.append(materialize(stage(spark, results[-1], tables), folder / name))
    raw, filtered, exact_deduped, near_deduped, mixed, packed = map(rows_of, results)

    filtered_ids = {row[0] for row in filtered}
    labels = read_table_rows(tables, "labels")
    assert set(filtered) < set(raw)
    assert sum((row[0] in filtered_ids) == row[1] for row in labels) >= 0.9 * len(
        labels
    )
    assert_same_rows(
        exact_deduped, {lower(row[1]): row for row in sorted(filtered)}.values()
    )
    expected_ids = {
        row[0] for row in brute_force_near_dedup(exact_deduped, 5, 80) if row[3]
    }
    assert_same_rows(
        near_deduped, [row for row in exact_deduped if row[0] in expected_ids]
    )

    words_before, words_after = (
        sum(len(words_of(row[1])) for row in rows) for rows in (near_deduped, mixed)
    )
    assert set(mixed) < set(near_deduped) and max(Counter(mixed).values()) == 2
    assert words_after == pytest.approx(1.5 * words_before, rel=0.05)
    assert_same_rows(
        [row[:1] for row in packed if row[2] == 0], [row[:1] for row in mixed]
    )
    assert_same_rows(corpus_pipeline.run(spark, tables), packed)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_edge_case_rows_and_empty_input(spark, tables, stage):
    docs = create_edge_case_documents(spark)
    result_df = stage(spark, docs, tables)
    if stage is corpus_pipeline.pack:
        assert_same_rows(
            result_df.where("token_start = 0").select("doc_id"), docs.select("doc_id")
        )
    else:
        assert result_df.dtypes == docs.dtypes
        assert set() < set(rows_of(result_df)) <= set(rows_of(docs))
    assert stage(spark, documents(spark, []), tables).collect() == []


def test_readme_example_runs(spark, tables, tmp_path):
    (tmp_path / "tables").symlink_to(tables)
    readme = Path(llm.__file__).with_name("README.md").read_text()
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(example.replace("hdfs:///corpus", str(tmp_path)), {})
    clean_df, shards_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("clean", "shards")
    )
    assert_same_rows(shards_df.drop("shard"), clean_df)
    assert 100 < clean_df.count() < 200


def test_cli_runs_single_query(spark, tables, folder):
    output_path = (folder / "counts").path
    main(["document_token_counts", "--tables", tables, "--output", output_path])
    assert spark.read.parquet(output_path).count() == len(
        read_table_rows(tables, "documents")
    )
