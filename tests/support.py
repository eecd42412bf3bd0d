"""Test helpers for comparing results and feeding explicit micro-batches to streaming jobs."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventlens.sources.feeds import close_feed, read_feed
from eventlens.sources.tables import SCHEMAS

EPOCH = datetime(1970, 1, 1)

_DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "double": "DOUBLE",
    "float": "FLOAT",
    "int": "INTEGER",
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
}


def at(seconds):
    """Convert epoch seconds to a naive datetime, passing None through."""
    return None if seconds is None else EPOCH + timedelta(seconds=seconds)


def create_dataframe(spark, rows, schema):
    """Create a DataFrame from tuples, given a DDL schema or an input table name."""
    return spark.createDataFrame(
        _to_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def rows_of(result):
    """Collect a DataFrame or an iterable of rows into a list of tuples."""
    return [
        tuple(row)
        for row in (result.collect() if isinstance(result, DataFrame) else result)
    ]


def read_table_rows(tables_dir, name):
    """Read an input table into a list of tuples without using Spark."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()
    ]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows are equal, ignoring order. ``tolerance`` applies only to floats."""
    actual, expected = (
        sorted(rows_of(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(left, right, tolerance) for left, right in pairs
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(sql, tables_dir):
    """Run a DuckDB query against a directory of input tables."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(tables_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection.sql(sql)


def assert_matches_sql(result, sql, tables_dir):
    """Assert that a DataFrame's column names, types and rows match a DuckDB query's."""
    expected = run_sql(sql, tables_dir)
    actual_schema = [(name, _DUCKDB_TYPES[dtype]) for name, dtype in result.dtypes]
    assert actual_schema == list(
        zip(expected.columns, map(str, expected.types), strict=True)
    )
    assert_same_rows(result, expected.fetchall())


def physical_plan(result):
    """Return a DataFrame's physical plan as a string."""
    return result._jdf.queryExecution().executedPlan().toString()


class Feed:
    """A file stream source where each batch passed to ``deliver`` is exactly one micro-batch."""

    def __init__(self, folder, schema, closable=False):
        self._closable = closable
        self.folder = folder.make_folder()
        self._schema = SCHEMAS.get(schema, schema)
        self._count = 0

    def deliver(self, *batches):
        for rows in batches:
            self._count += 1
            file = self.folder / f"{self._count:04d}.parquet"
            pq.write_table(_to_arrow_table(rows, self._schema), file.path)
            file.set_modified(
                int(datetime.now().timestamp() - 600) * 1000 + self._count
            )
        return self

    def close(self):
        close_feed(self.folder)
        return self

    def stream(self):
        return read_feed(
            self.folder, self._schema, closable=self._closable, files_per_delivery=1
        )


def run_with_restart(job, run, schema, batches, closed=False):
    """Run a job on the first micro-batch, then add the remaining batches and restart it."""
    feed = Feed(run.output / "_input", schema, closable=closed).deliver(batches[0])
    job(feed.stream(), run)
    feed.deliver(*batches[1:])
    return job((feed.close() if closed else feed).stream(), run)


def delete_last_commit(run):
    """Delete the last checkpoint commit to simulate a crash between a batch's writes and commit."""
    last_commit = max(
        (run.checkpoint / "commits").children(), key=lambda file: int(file.name)
    )
    Path(last_commit.path).unlink()
    Path(last_commit.path).with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def _to_arrow_table(rows, schema):
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [repr(value + 0.0) for value in row if isinstance(value, float)]


def _values_match(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
