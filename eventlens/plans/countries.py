"""Queries that aggregate contact records per country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.jobs import countries
from eventlens.plans.shared_sql import CONTACT_FIELDS
from eventlens.sources.replay import replayed
from eventlens.sources.tables import read_table, stream_table
from eventlens.streaming.run import StreamRun


def country_count_max(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the record count and maximum tel per country."""
    return countries.count_and_max(read_table(spark, sf_dir, "contacts"))


COUNT_AND_MAX_SQL = f"""
WITH {CONTACT_FIELDS}
SELECT country, count(id) AS id_count, max(tel_number) AS max_tel FROM fields GROUP BY country
"""


def country_count_max_changelog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit a changelog of the record count and maximum tel per country."""
    with replayed(read_table(spark, sf_dir, "contacts"), "seq") as contacts:
        return countries.publish_count_and_max_changes(
            contacts, StreamRun.in_scratch(spark)
        )


COUNT_AND_MAX_CHANGES_SQL = f"""
WITH {CONTACT_FIELDS},
steps AS (
    SELECT seq, country, count(id) OVER so_far AS id_count, max(tel_number) OVER so_far AS max_tel,
        count(*) OVER earlier = 0 AS is_first,
        count(id) OVER earlier AS old_count, max(tel_number) OVER earlier AS old_max
    FROM fields
    WINDOW so_far AS (PARTITION BY country ORDER BY seq),
        earlier AS (
            PARTITION BY country ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
),
updates AS (
    SELECT * FROM steps
    WHERE NOT is_first AND (id_count <> old_count OR max_tel IS DISTINCT FROM old_max)
)
SELECT seq, '+I' AS op, country, id_count, max_tel FROM steps WHERE is_first
UNION ALL SELECT seq, '-U', country, old_count, old_max FROM updates
UNION ALL SELECT seq, '+U', country, id_count, max_tel FROM updates
"""


def country_tel_rolling_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit each country's running total of tel after every record."""
    with replayed(read_table(spark, sf_dir, "contacts"), "seq") as contacts:
        return countries.publish_rolling_tel_sums(contacts, StreamRun.in_scratch(spark))


ROLLING_TEL_SUMS_SQL = f"""
WITH {CONTACT_FIELDS}
SELECT seq, country,
    try_cast(sum(tel_number) OVER (PARTITION BY country ORDER BY seq) AS BIGINT) AS running_sum
FROM fields WHERE country_is_string AND tel_is_integer AND tel_number IS NOT NULL
"""


def distinct_countries_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit each country once, when it first appears."""
    with replayed(read_table(spark, sf_dir, "contacts"), "seq") as contacts:
        return countries.publish_new_countries(contacts, StreamRun.in_scratch(spark))


FIRST_APPEARANCES_SQL = f"""
WITH {CONTACT_FIELDS}
SELECT country, min(seq) AS first_seq FROM fields GROUP BY country
"""


def country_count_sum_custom(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count and sum of tel per country with a mergeable multi-column aggregate."""
    return countries.aggregate_tels(
        read_table(spark, sf_dir, "contacts"), countries.CountAndSum()
    )


COUNT_AND_SUM_SQL = f"""
WITH {CONTACT_FIELDS}
SELECT country, count(*) AS tel_count, try_cast(sum(tel_number) AS BIGINT) AS tel_sum
FROM fields WHERE tel_number IS NOT NULL GROUP BY country
"""


def country_two_largest_tel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the top two tel values per country with an aggregate that emits multiple rows."""
    contacts = stream_table(spark, sf_dir, "contacts")
    run = StreamRun.in_scratch(spark)
    return countries.keep_tel_aggregate(contacts, run, countries.LargestTels(slots=2))


TWO_LARGEST_TELS_SQL = f"""
WITH {CONTACT_FIELDS}
SELECT country,
    (row_number() OVER (PARTITION BY country ORDER BY tel_number DESC))::INTEGER AS slot,
    tel_number AS tel
FROM fields WHERE tel_number IS NOT NULL QUALIFY slot <= 2 AND tel_number <> 0
"""


def country_two_largest_tel_changelog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit a changelog of tel values entering or leaving each country's top two."""
    with replayed(read_table(spark, sf_dir, "contacts"), "seq") as contacts:
        run = StreamRun.in_scratch(spark)
        return countries.publish_tel_aggregate_changes(
            contacts, run, countries.UnrankedTopTels(slots=2)
        )


TWO_LARGEST_TEL_CHANGES_SQL = f"""
WITH {CONTACT_FIELDS},
held AS (
    SELECT seq, country, tel_number AS tel,
        (max(tel_number, 2) OVER (
            PARTITION BY country ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ))[2] AS smaller
    FROM fields WHERE tel_number IS NOT NULL
)
SELECT seq, '+I' AS op, country, tel FROM held WHERE tel <> 0 AND (smaller IS NULL OR tel > smaller)
UNION ALL SELECT seq, '-D', country, smaller FROM held WHERE smaller <> 0 AND tel > smaller
"""


def country_count_sum_retracting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the count and sum per country, retracting old versions as contacts change."""
    with replayed(read_table(spark, sf_dir, "contacts"), "seq") as contacts:
        run = StreamRun.in_scratch(spark)
        return countries.keep_current_tel_aggregate(
            contacts, run, countries.CountAndSum()
        )


CURRENT_COUNT_AND_SUM_SQL = f"""
WITH {CONTACT_FIELDS},
newest AS (SELECT * FROM fields WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id))
SELECT country, count(*) AS tel_count, try_cast(sum(tel_number) AS BIGINT) AS tel_sum
FROM newest WHERE tel_number IS NOT NULL GROUP BY country
"""


def country_age_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute age statistics per country using the latest version of each contact."""
    contacts, ages = (
        read_table(spark, sf_dir, name) for name in ("contacts", "contact_ages")
    )
    return countries.age_profile(contacts, ages)


AGE_PROFILE_SQL = f"""
WITH {CONTACT_FIELDS},
newest AS (SELECT id, arg_max_null(country, seq) AS country FROM fields GROUP BY id),
ages AS (SELECT id, max(age) AS age FROM contact_ages WHERE age BETWEEN 0 AND 120 GROUP BY id)
SELECT country, count(*) AS contact_count, min(age) AS min_age, max(age) AS max_age,
    avg(age) AS mean_age
FROM newest JOIN ages USING (id) GROUP BY country
"""
