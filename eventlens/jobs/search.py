"""Search indexing jobs for a stream of ``seq`` and ``doc``, a map of strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.sinks.bulk import BulkLimits, Sender, send_in_bulk
from eventlens.sinks.retry import RetryPolicy
from eventlens.sinks.search_index import SearchIndexes
from eventlens.streaming.run import Delivery, StreamRun

# Schema of the bulk actions sent by :func:`send_documents`.
ACTION_SCHEMA = "seq bigint, doc_id string, doc map<string,string>"


def get_document_entry(field_name: str) -> Column:
    """Return the value of a document field, or null if it is missing or empty."""
    return F.nullif(F.try_element_at("doc", F.lit(field_name)), F.lit(""))


def keep_indexes(
    documents: DataFrame,
    run: StreamRun,
    index: str | None = None,
    index_entry: str = "name",
    id_entry: str = "id",
) -> DataFrame:
    """Upsert documents into ``index`` or, if unset, the index named by their ``index_entry`` field.

    A newer version replaces the whole document. Documents without an id or an index are
    quarantined. Returns one row per field of every stored document.
    """
    indexes = SearchIndexes(run.output / "indexes")
    index_name = get_document_entry(index_entry) if index is None else F.lit(index)
    is_routable = index_name.isNotNull() & get_document_entry(id_entry).isNotNull()

    def process_batch(delivery: Delivery) -> None:
        routed_df = delivery.rows.withColumns(
            {"index_name": index_name, "doc_id": get_document_entry(id_entry)}
        )
        run.set_aside(
            delivery, delivery.rows.where(~is_routable), delivery.counter(~is_routable)
        )
        indexes.upsert(routed_df.where(is_routable), delivery.number)

    run.for_each_delivery(documents.select("seq", "doc"), process_batch)
    fields = F.explode("doc").alias("field_name", "field_value")
    return indexes.read().select("index_name", "doc_id", fields, "seq")


def send_documents(
    documents: DataFrame,
    run: StreamRun,
    sender: Sender,
    limits: BulkLimits = BulkLimits(),
    retry_policy: RetryPolicy = RetryPolicy(),
    id_entry: str = "id",
) -> None:
    """Send every document that has an id to an external service, with at-least-once semantics.

    A micro-batch is committed only after all its documents are sent. If a request exhausts
    ``retry_policy``, the job fails and the batch is resent on restart.
    """
    actions = documents.select(
        "seq", get_document_entry(id_entry).alias("doc_id"), "doc"
    )

    def process_batch(delivery: Delivery) -> None:
        send_in_bulk(delivery.rows, delivery.number, sender, limits, retry_policy)

    run.for_each_delivery(actions.dropna(subset=["doc_id"]), process_batch)
