"""Fixtures for the corpus operator tests."""

import duckdb
import pyarrow as pa
import pytest

from scoresheet.llm import neighbourhoods
from scoresheet.llm.tables import SCHEMAS, load_reference_query
from scoresheet.operators import lookup


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(neighbourhoods, "TILE_ITEMS", 8)


@pytest.fixture
def no_broadcasts(monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)


@pytest.fixture
def by_sql():
    def run_reference_query(query_name, data_dir):
        with duckdb.connect() as connection:
            for table in SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
                )
            return pa.table(connection.sql(load_reference_query(query_name)))

    return run_reference_query


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan
