"""Test helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from scoresheet.sources.tables import SCHEMAS

NEW_YEAR = datetime(2024, 1, 1, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


@contextmanager
def settings(spark, values):
    """Temporarily set Spark configs. On exit they revert to defaults, not their prior values."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


@contextmanager
def executed_plans(spark):
    """Yield a list that is filled on exit with the physical plan of every action in the block."""

    def list_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    plans, prior_executions = [], list_executions()
    last_id = (
        -1 if prior_executions.isEmpty() else prior_executions.last().executionId()
    )
    yield plans
    newest_first = list_executions().reverseIterator()
    while (
        newest_first.hasNext()
        and (execution := newest_first.next()).executionId() > last_id
    ):
        plans.append(execution.physicalPlanDescription())


def at(**offset):
    """Return the timestamp at the given offset from 2024-01-01 00:00 UTC."""
    return NEW_YEAR + timedelta(**offset)


def arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts, treating missing dict keys as null.

    ``schema`` is a table name or a DDL string.
    """
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(",")]
    names = [name for name, _ in fields]
    records = [
        row if isinstance(row, dict) else dict(zip(names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in fields),
    )


def make_df(spark, schema, rows):
    """Build a DataFrame from a schema and rows as accepted by ``arrow_table``."""
    return spark.createDataFrame(arrow_table(schema, rows))


def write_tables(folder, **tables):
    """Write every input table to ``folder`` as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), Path(folder) / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder, table_name):
    """Read a Parquet table from ``folder`` as a list of dicts."""
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def run_sql(folder, sql):
    """Run ``sql`` in DuckDB against the tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(folder).glob("*.parquet"):
            if table_path.stem in sql:
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'"
                )
        return pa.table(connection.sql(sql))


def to_sorted_rows(result):
    """Convert a DataFrame, Arrow table or iterable of rows to a sorted list of tuples."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row):
        exact_values = [
            (value is None, value)
            for value in row
            if not isinstance(value, float) and value is not None
        ]
        return (
            repr(exact_values),
            [value is None for value in row],
            [value for value in row if isinstance(value, float)],
        )

    rows = [
        tuple(v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in row)
        for row in result
    ]
    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert rows match in any order, with a relative or absolute ``tolerance`` for doubles."""

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row!r:.600} != {expected_row!r:.600}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
