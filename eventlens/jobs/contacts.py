"""Jobs that parse, transform, join and store contact records received as JSON strings.

A complete record is ``{"name": ..., "tel": ..., "addr": {"country": ..., "city": ...}}``. Malformed
records never fail a job: they produce nulls or are quarantined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.custom.json_records import parse_json_object, get_nested_string
from eventlens.functions.json_text import (
    JsonField,
    integer_at,
    is_object,
    replace_number,
    string_at,
    text_at,
    with_json_fields,
)
from eventlens.functions.text import split_literal
from eventlens.sinks.declared_table import DeclaredTable
from eventlens.sinks.delivery_log import DeliveryLog
from eventlens.sinks.versioned_table import VersionedTable
from eventlens.storage import Location
from eventlens.streaming.joins import join_streams
from eventlens.streaming.run import Delivery, StreamRun

_FIELD_PATHS = {"name": "$.name", "tel": "$.tel", "country": "$.addr.country"}
_JOINED_COLUMNS = ("seq", "id", "name", "tel", "country", "age")
_INT_RANGE = range(-(2**31), 2**31)


def extract_contact_fields(contacts: DataFrame, **extra_fields: JsonField) -> DataFrame:
    """Replace ``data`` with name, tel and country string columns, plus any ``extra_fields``."""
    text_fields = {name: text_at(path) for name, path in _FIELD_PATHS.items()}
    return with_json_fields(contacts, "data", **text_fields, **extra_fields).drop(
        "data"
    )


def labelled_contacts(contacts: DataFrame) -> DataFrame:
    """Flatten the records, rename ``tel`` to ``telephone`` and set ``id`` to ``<id>_<name>``."""
    label = F.concat(F.col("id").cast("string"), F.lit("_"), "name")
    return (
        extract_contact_fields(contacts)
        .withColumnRenamed("tel", "telephone")
        .withColumn("id", label)
    )


def preview_contacts(contacts: DataFrame, num_rows: int = 3) -> DataFrame:
    """Return the first ``num_rows`` records in arrival order, parsing only those."""
    return extract_contact_fields(contacts.orderBy("seq").limit(num_rows))


def explode_name_parts(contacts: DataFrame, delimiter: str) -> DataFrame:
    """Split each name on ``delimiter`` and return one row per part with its zero-based position."""
    name_parts = F.posexplode(split_literal(F.col("name"), delimiter)).alias(
        "piece_no", "piece"
    )
    return extract_contact_fields(contacts).select("seq", "id", "name", name_parts)


def country_of(contact: tuple) -> tuple:
    """Map function: return a contact's seq, id and country."""
    return (
        contact.seq,
        contact.id,
        get_nested_string(parse_json_object(contact.data), "addr", "country"),
    )


def cities_of(contact: tuple) -> Iterator[tuple]:
    """Flat-map function: yield a contact's seq, id and city, or nothing if it has no city."""
    city = get_nested_string(parse_json_object(contact.data), "addr", "city")
    if city is not None:
        yield contact.seq, contact.id, city


def parse_contact(data: str | None) -> Iterator[tuple]:
    """Table function: yield name, tel and country if all are present with the expected types."""
    record = parse_json_object(data) or {}
    name = get_nested_string(record, "name")
    country = get_nested_string(record, "addr", "country")
    tel = record.get("tel")
    if (
        name is not None
        and country is not None
        and type(tel) is int
        and tel in _INT_RANGE
    ):
        yield name, tel, country


def join_ages(contacts: DataFrame, contact_ages: DataFrame) -> DataFrame:
    """Inner join contact versions to ages on ``id`` (many-to-many).

    Both sides may be large, so there is no broadcast hint; adaptive execution handles skewed keys.
    """
    return (
        extract_contact_fields(contacts)
        .join(contact_ages, "id")
        .select(*_JOINED_COLUMNS)
    )


def join_age_streams(contacts: DataFrame, ages: DataFrame, run: StreamRun) -> DataFrame:
    """Run :func:`join_ages` as an append-only stream-stream join. State never expires."""
    joined = join_streams(
        extract_contact_fields(contacts), ages, "id", run, "contacts_with_ages"
    )
    return joined.select(*_JOINED_COLUMNS)


def store_countries(contacts: DataFrame, run: StreamRun) -> DataFrame:
    """Append each record's country to a declared table, whose third column is named ``data``."""
    countries = extract_contact_fields(contacts).select("seq", "id", "country")
    return run.append_to_table(
        countries, "contact_countries", "seq bigint, id bigint, data string"
    )


def with_incremented_tel(contacts: DataFrame, **extra_fields: JsonField) -> DataFrame:
    """Add ``tel`` incremented by 1, the updated JSON as ``edited``, and any ``extra_fields``.

    Both are null unless the record is an object whose tel and tel + 1 are 64-bit integers.
    """
    parsed = with_json_fields(contacts, "data", tel=integer_at("$.tel"), **extra_fields)
    edited = F.when(
        F.col("tel").isNotNull(), replace_number(F.col("data"), "tel", F.col("tel"))
    )
    return parsed.withColumn("tel", F.try_add("tel", F.lit(1))).withColumn(
        "edited", edited
    )


def store_edited_contacts(
    contacts: DataFrame,
    output: Location,
    edit: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Append valid records to a declared table with tel incremented by 1; quarantine the rest.

    If given, ``edit`` transforms the JSON string of each valid record instead; see
    :func:`eventlens.custom.json_records.json_record_udf` for writing one in Python.
    """
    schema = "seq bigint, id bigint, tel bigint, data string"
    table = DeclaredTable(output, "edited_contacts", schema)
    quarantine = DeliveryLog(output / "quarantine")
    is_valid = F.col("tel").isNotNull()
    # The input may be arbitrarily large, so it is read once per output rather than cached.
    parsed = with_incremented_tel(contacts)
    valid_rows = parsed.where(is_valid)
    if edit:
        rewritten = valid_rows.withColumn("edited", edit(F.col("data")))
        valid_rows = with_json_fields(rewritten, "edited", tel=integer_at("$.tel"))

    # The batch number comes from the quarantine, which is written last, so retries are safe.
    batch_no = quarantine.last_delivery() + 1
    table.insert_once(valid_rows.select("seq", "id", "tel", "edited"), batch_no)
    quarantine.append(parsed.where(~is_valid).select(*contacts.columns), batch_no)
    return table.read()


def edit_and_filter(
    contacts: DataFrame, run: StreamRun, country_part: str
) -> DataFrame:
    """Increment tel by 1 and append the records whose country contains ``country_part``."""
    log = run.log("contacts")

    def process_batch(batch: Delivery) -> None:
        invalid_rows = batch.rows.where(F.isnull("tel")).select("seq", "id", "data")
        run.set_aside(batch, invalid_rows, batch.counter(F.isnull("tel")))
        matched = batch.rows.where(F.col("edited").isNotNull()).withColumn(
            "data", F.col("edited")
        )
        log.append(matched.select("seq", "id", "country", "tel", "data"), batch.number)

    edited = with_incremented_tel(contacts, country=string_at("$.addr.country"))
    json_if_matched = F.when(F.col("country").contains(country_part), F.col("edited"))
    run.for_each_delivery(edited.withColumn("edited", json_if_matched), process_batch)
    return log.read("seq bigint, id bigint, country string, tel bigint, data string")


@contextmanager
def good_versions(
    contacts: DataFrame, batch_no: int, quarantine: DeliveryLog
) -> Iterator[DataFrame]:
    """Yield the parsed records that have an id and are JSON objects; quarantine the rest."""
    parsed = extract_contact_fields(
        contacts.withColumn("raw", F.col("data")), is_object=is_object()
    )
    is_valid = F.col("id").isNotNull() & F.col("is_object")
    with Delivery(
        parsed.withColumn("raw", F.when(~is_valid, F.col("raw"))), batch_no
    ) as batch:
        if batch.counter(~is_valid)():
            invalid_rows = batch.rows.where(~is_valid).select(
                "seq", "id", F.col("raw").alias("data")
            )
            batch.alongside(quarantine.append, invalid_rows, batch_no)
        yield batch.rows.where(is_valid).drop("raw", "is_object")


class LatestContacts:
    """A table of each contact's latest valid version. Batches can be loaded in any order."""

    def __init__(self, location: Location) -> None:
        schema = "id bigint, seq bigint, name string, tel string, country string"
        self._table = VersionedTable(location / "contacts", ["id"], schema)
        self.quarantine = DeliveryLog(location / "quarantine")

    def merge(self, contacts: DataFrame, batch_no: int) -> None:
        """Upsert a batch. Reloading it with the same ``batch_no`` is idempotent.

        Rows without an id or a JSON object are quarantined and never overwrite existing rows.
        """
        with good_versions(contacts, batch_no, self.quarantine) as versions:
            self._table.upsert(versions, self._table.next_version(), newest_by="seq")

    def read(self) -> DataFrame:
        """Return one row per contact."""
        return self._table.read()


def merge_latest_contacts(contacts: DataFrame, output: Location, batch_no: int) -> None:
    """Upsert a numbered batch of records into the table of each contact's latest valid version."""
    LatestContacts(output).merge(contacts, batch_no)
