"""An SCD Type 2 table of each contact's details at any point in the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import union_by_name
from eventlens.jobs.contacts import good_versions
from eventlens.operators.timeline import COPIES, RunningAggregate, Timeline
from eventlens.sinks.delivery_log import DeliveryLog
from eventlens.sinks.versioned_table import VersionedTable
from eventlens.storage import Location, materialize, temporary_folder

_DETAILS = ("name", "tel", "country")
_STORED_SCHEMA = (
    "id bigint, seq bigint, name string, tel string, country string, opens boolean,"
    " valid_to_seq bigint"
)


class ContactHistory:
    """Contact versions with their ``seq`` validity ranges. Batches can be loaded in any order.

    Records with unchanged details are stored but excluded from reads, because a late-arriving
    older record can turn one of them into a change.
    """

    def __init__(self, location: Location) -> None:
        self._table = VersionedTable(location / "history", ["id"], _STORED_SCHEMA)
        self.quarantine = DeliveryLog(location / "quarantine")

    def merge(self, contacts: DataFrame, batch_no: int) -> None:
        """Rebuild the history of the contacts in a batch. Reloading a batch is idempotent."""
        with (
            good_versions(contacts, batch_no, self.quarantine) as records,
            temporary_folder(contacts.sparkSession, "history") as temp_dir,
        ):
            revision = self._table.revise(self._table.next_version(), records)
            records = union_by_name(records, revision.stored).select(
                "id", "seq", *_DETAILS
            )
            flagged_records = _with_version_starts(
                materialize(records, temp_dir / "records")
            )
            revision.commit(
                _with_version_ends(materialize(flagged_records, temp_dir / "marked"))
            )

    def read(self) -> DataFrame:
        """Return one row per version. ``valid_to_seq`` is exclusive, and null for current rows."""
        versions = (
            self._table.read().where("opens").withColumnRenamed("seq", "valid_from_seq")
        )
        return versions.select("id", "valid_from_seq", "valid_to_seq", *_DETAILS)


def merge_contact_history(contacts: DataFrame, output: Location, batch_no: int) -> None:
    """Merge a numbered batch of records into the contact history table."""
    ContactHistory(output).merge(contacts, batch_no)


def _with_version_starts(records: DataFrame) -> DataFrame:
    details = F.struct(*_DETAILS)
    timeline = Timeline.of(records, ["id"], ["seq"], merge_copies=True).previous(
        earlier=details
    )
    flagged_records = timeline.new_rows().withColumn(
        "opens", ~details.eqNullSafe(F.col("earlier"))
    )
    return flagged_records.drop("earlier", COPIES)


def _with_version_ends(flagged_records: DataFrame) -> DataFrame:
    """Set ``valid_to_seq`` to the next version's start by scanning in descending ``seq`` order."""
    reversed_timeline = Timeline.of(
        flagged_records.withColumn("age", F.bitwise_not("seq")), ["id"], ["age"]
    )
    next_start = RunningAggregate.min(
        F.when(F.col("opens"), F.col("seq"))
    ).with_previous("valid_to_seq")
    return (
        reversed_timeline.running(opening=next_start).new_rows().drop("age", "opening")
    )
