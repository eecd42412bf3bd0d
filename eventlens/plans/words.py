"""Word count queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.formats.lines import write_text_lines
from eventlens.jobs import text_archive, words
from eventlens.plans.shared_sql import WORD_PATTERN
from eventlens.sources.replay import Replay, replayed
from eventlens.sources.synthetic import SyntheticRows
from eventlens.sources.tables import read_table, repartition_if_small, stream_table
from eventlens.storage import scratch_folder, temporary_folder
from eventlens.streaming.run import StreamRun

_RUNNING_COUNTS_CTE = """
counted AS (
    SELECT seq, word, count(*) OVER (PARTITION BY word ORDER BY seq) AS running_count
    FROM word_draws JOIN word_list USING (word_id)
)"""


def word_count_text_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export ``text_lines`` as text files, count their words and write the counts as text."""
    with temporary_folder(spark, "text-files") as input_dir:
        write_text_lines(read_table(spark, sf_dir, "text_lines"), "line", input_dir)
        return words.count_text_files(input_dir, scratch_folder(spark, "word-counts"))


WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS word_count
FROM (SELECT unnest(regexp_extract_all(line, {WORD_PATTERN})) AS word FROM text_lines) GROUP BY word
"""


def word_count_csv_changelog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay ``text_lines`` as a CSV stream and maintain word counts in a JSON changelog."""
    lines = read_table(spark, sf_dir, "text_lines").select("line")
    with temporary_folder(spark, "csv-files") as input_dir:
        line_stream = Replay(lines, input_dir, file_format="csv").release().stream()
        return words.publish_count_changes(line_stream, StreamRun.in_scratch(spark))


LIVE_WORD_COUNTS_SQL = f"SELECT *, 1::BIGINT AS live_records FROM ({WORD_COUNTS_SQL})"


def word_running_counts_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up the word for each streamed word ID and emit its running count."""
    word_list = read_table(spark, sf_dir, "word_list")
    with replayed(read_table(spark, sf_dir, "word_draws"), "seq") as draws:
        return words.write_running_counts(draws, word_list, StreamRun.in_scratch(spark))


RUNNING_WORD_COUNTS_SQL = f"WITH {_RUNNING_COUNTS_CTE} SELECT * FROM counted"


def word_count_change_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain word counts over a stream of word IDs and write each update as change records."""
    word_list = read_table(spark, sf_dir, "word_list")
    with replayed(read_table(spark, sf_dir, "word_draws"), "seq") as draws:
        return words.publish_draw_changes(draws, word_list, StreamRun.in_scratch(spark))


WORD_COUNT_CHANGES_SQL = f"""
WITH {_RUNNING_COUNTS_CTE}
SELECT seq, if(running_count = 1, '+I', '+U') AS op, word, running_count AS word_count,
    'INSERT' AS change_type
FROM counted
UNION ALL SELECT seq, '-U', word, running_count - 1, 'DELETE' FROM counted WHERE running_count > 1
"""


def frequent_words_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track the most frequent words of a text stream without keeping a count for every word."""
    lines = stream_table(spark, sf_dir, "text_lines")
    return words.track_frequent_words(lines, StreamRun.in_scratch(spark))


def top_words_by_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 most frequent words per language in ``documents``."""
    return words.top_words(repartition_if_small(read_table(spark, sf_dir, "documents")))


TOP_WORDS_SQL = f"""
WITH occurrences AS (
    SELECT doc_id, lang, unnest(regexp_extract_all(text, {WORD_PATTERN})) AS word FROM documents
),
counts AS (
    SELECT lang, word, count(*) AS word_count, count(DISTINCT doc_id) AS doc_count
    FROM occurrences GROUP BY ALL
)
SELECT lang,
    (row_number() OVER (PARTITION BY lang ORDER BY word_count DESC, word))::INTEGER AS place,
    word, word_count, doc_count
FROM counts QUALIFY place <= 20
"""


def synthetic_rows_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate seeded random word draws with the same row count as ``word_draws``."""
    generator = SyntheticRows(
        "word_id int, data string", seed=42, bounds={"word_id": (0, 17)}
    )
    return generator.table(spark, read_table(spark, sf_dir, "word_draws").count())


def text_stream_rolling_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive a stream of lines in part files that roll over at 64 KiB."""
    lines = stream_table(spark, sf_dir, "text_lines")
    return text_archive.archive_lines(
        lines, StreamRun.in_scratch(spark), max_file_bytes=65_536
    )
