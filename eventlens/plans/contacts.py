"""Queries on contact records stored as JSON strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.custom.rows import flat_map_rows, map_rows, register_table_function
from eventlens.jobs import contacts as jobs
from eventlens.jobs.contact_history import ContactHistory
from eventlens.plans.shared_sql import CONTACT_FIELDS
from eventlens.sources.replay import in_batches, replayed
from eventlens.sources.tables import read_table, stream_table
from eventlens.storage import scratch_folder
from eventlens.streaming.run import StreamRun


def contact_fields_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract JSON fields as string columns, with nulls for missing or malformed values."""
    return jobs.extract_contact_fields(read_table(spark, sf_dir, "contacts"))


CONTACT_TEXTS_SQL = (
    f"WITH {CONTACT_FIELDS} SELECT seq, id, name, tel, country FROM fields"
)


def contact_column_reshape(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract fields, drop the raw JSON, rename tel to telephone and append the name to the id."""
    return jobs.labelled_contacts(read_table(spark, sf_dir, "contacts"))


LABELLED_CONTACTS_SQL = f"""
WITH {CONTACT_FIELDS}
SELECT seq, id || '_' || name AS id, name, tel AS telephone, country FROM fields
"""


def contact_first_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first three contact records in seq order."""
    return jobs.preview_contacts(read_table(spark, sf_dir, "contacts"))


FIRST_CONTACTS_SQL = f"{CONTACT_TEXTS_SQL} ORDER BY seq LIMIT 3"


def contact_name_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each contact's name on "i" and explode it into one row per part."""
    return jobs.explode_name_parts(read_table(spark, sf_dir, "contacts"), "i")


NAME_PIECES_SQL = f"""
WITH {CONTACT_FIELDS},
split AS (SELECT seq, id, name, string_split(name, 'i') AS pieces FROM fields)
SELECT seq, id, name, (generate_subscripts(pieces, 1) - 1)::INTEGER AS piece_no,
    unnest(pieces) AS piece
FROM split
"""


def contact_sql_lateral_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse records into typed columns by calling a registered function in a SQL lateral view."""
    parsed_schema = "name string, tel int, country string"
    register_table_function(spark, "parse_contact", jobs.parse_contact, parsed_schema)
    return spark.sql(
        "SELECT * FROM {contacts} LATERAL VIEW inline(parse_contact(data)) parsed",
        contacts=read_table(spark, sf_dir, "contacts"),
    )


TYPED_CONTACTS_SQL = f"""
WITH {CONTACT_FIELDS}
SELECT seq, id, data, name, try_cast(tel_number AS INTEGER) AS tel, country FROM fields
WHERE json_type(doc, '$.name') = 'VARCHAR' AND country_is_string AND tel_is_integer
    AND try_cast(tel_number AS INTEGER) IS NOT NULL
"""


def contact_map_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each contact record to its seq, id and country."""
    contacts = read_table(spark, sf_dir, "contacts")
    return map_rows(contacts, jobs.country_of, "seq bigint, id bigint, country string")


STRING_COUNTRIES_SQL = f"""
WITH {CONTACT_FIELDS}
SELECT seq, id, CASE WHEN country_is_string THEN country END AS country FROM fields
"""


def contact_flat_map_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract cities with a flat map, which can yield zero or more rows per contact."""
    contacts = read_table(spark, sf_dir, "contacts")
    return flat_map_rows(contacts, jobs.cities_of, "seq bigint, id bigint, city string")


CITIES_SQL = f"""
WITH {CONTACT_FIELDS}
SELECT seq, id, doc ->> '$.addr.city' AS city FROM fields
WHERE json_type(doc, '$.addr.city') = 'VARCHAR'
"""


def contact_country_insert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the country from each streamed record and append it to a predefined table."""
    contacts = stream_table(spark, sf_dir, "contacts")
    return jobs.store_countries(contacts, StreamRun.in_scratch(spark))


STORED_COUNTRIES_SQL = (
    f"WITH {CONTACT_FIELDS} SELECT seq, id, country AS data FROM fields"
)


def contact_tel_increment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Increment each record's tel by 1, preserving other fields, and write the result."""
    contacts = read_table(spark, sf_dir, "contacts")
    return jobs.store_edited_contacts(
        contacts, scratch_folder(spark, "edited-contacts")
    )


def contact_update_country_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Increment each streamed record's tel by 1 and keep those whose country contains "China"."""
    contacts = stream_table(spark, sf_dir, "contacts")
    return jobs.edit_and_filter(contacts, StreamRun.in_scratch(spark), "China")


def contact_age_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join the parsed contacts to a large table of ages on id."""
    contacts, ages = (
        read_table(spark, sf_dir, name) for name in ("contacts", "contact_ages")
    )
    return jobs.join_ages(contacts, ages)


def contact_age_join_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a stream-stream join of contacts and ages, regardless of which side arrives first."""
    contacts, ages = (
        read_table(spark, sf_dir, name) for name in ("contacts", "contact_ages")
    )
    with (
        replayed(contacts, deliveries=3) as contact_stream,
        replayed(ages, deliveries=3) as age_stream,
    ):
        return jobs.join_age_streams(
            contact_stream, age_stream, StreamRun.in_scratch(spark)
        )


CONTACTS_WITH_AGES_SQL = f"""
WITH {CONTACT_FIELDS}
SELECT seq, id, name, tel, country, age FROM fields JOIN contact_ages USING (id)
"""


def contact_latest_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert unordered batches into a table holding the latest valid version of each contact."""
    latest_contacts = jobs.LatestContacts(scratch_folder(spark, "latest-contacts"))
    with in_batches(read_table(spark, sf_dir, "contacts")) as batches:
        for batch_id, contacts in enumerate(batches, start=1):
            latest_contacts.merge(contacts, batch_id)
    return latest_contacts.read()


LATEST_CONTACTS_SQL = f"""
WITH {CONTACT_FIELDS}
SELECT id, seq, name, tel, country FROM fields WHERE id IS NOT NULL AND json_type(doc) = 'OBJECT'
QUALIFY seq = max(seq) OVER (PARTITION BY id)
"""


def contact_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge unordered batches into an SCD Type 2 history of each contact."""
    history = ContactHistory(scratch_folder(spark, "contact-history"))
    with in_batches(read_table(spark, sf_dir, "contacts")) as batches:
        for batch_id, contacts in enumerate(batches, start=1):
            history.merge(contacts, batch_id)
    return history.read()


CONTACT_VERSIONS_SQL = f"""
WITH {CONTACT_FIELDS},
openings AS (
    SELECT id, seq, name, tel, country FROM fields
    WHERE id IS NOT NULL AND json_type(doc) = 'OBJECT'
    QUALIFY [name, tel, country]
        IS DISTINCT FROM lag([name, tel, country]) OVER (PARTITION BY id ORDER BY seq)
)
SELECT id, seq AS valid_from_seq, lead(seq) OVER (PARTITION BY id ORDER BY seq) AS valid_to_seq,
    name, tel, country
FROM openings
"""
