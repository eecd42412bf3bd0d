"""Prepare a text corpus for training: filtering, deduplication, mixing, packing and sharding.

The operators take a DataFrame of documents with ``doc_id`` (bigint) and ``text`` (string) columns.
They all handle the following edge cases the same way; see each docstring for specifics:

* Null text is treated as an empty string, and text is never truncated.
* Empty input produces an empty result with the usual schema.
* An output column overwrites an input column of the same name. No other column names are reserved.

Intermediate tables are written under ``spark.checkpoint.dir`` so that jobs tolerate executor loss.
"""
