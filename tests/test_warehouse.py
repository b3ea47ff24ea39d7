"""The incremental warehouse load: changed rows only, late records, and an external database."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from venuelake.functions.parse import run_date
from venuelake.plans import silver, warehouse
from venuelake.sources.database import Database, database_settings
from venuelake.sources.tables import read_bronze_records


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def bronze(spark, sf0001):
    return read_bronze_records(spark, sf0001).withColumn("run_date", run_date()).cache()


@pytest.fixture(scope="module")
def silver_tables(spark, bronze):
    tables = silver.silver_tables_from(silver.latest_listings(bronze).checkpoint())
    return {name: df.cache() for name, df in tables.items()}


@pytest.fixture(scope="module")
def loaded(spark, bronze, tmp_path_factory):
    """A warehouse after one load of every run date: folder and runs."""
    root = str(tmp_path_factory.mktemp("warehouse"))
    return root, warehouse.load_changes(spark, bronze, root)


def expected_rows(tables, name, day):
    rows = tables[name].where(F.col("run_date") == F.lit(day)).drop("run_date")
    return _rows(rows.toDF(*[c.upper() for c in rows.columns]))


def test_report_matches_sql(spark, sf0001, loaded):
    root, runs = loaded
    assert assert_matches(warehouse.load_report(spark, root, runs), warehouse.WAREHOUSE_INCREMENTAL_LOAD_SQL, sf0001) > 100


def test_settings_of_an_external_database():
    given = {"WAREHOUSE_URL": "jdbc:x", "WAREHOUSE_USER": "me", "WAREHOUSE_PASSWORD": "made-up"}
    assert database_settings({"HOME": "/"}) is None
    assert database_settings(given) == {"url": "jdbc:x", "user": "me", "password": "made-up"}
    with pytest.raises(ValueError, match="WAREHOUSE_PASSWORD"):
        database_settings({**given, "WAREHOUSE_PASSWORD": ""})


class InMemory(Database):
    """The loader's SQL run by DuckDB in place of a JDBC connection."""

    def __init__(self):
        super().__init__({})
        self.con, self.touched = duckdb.connect(), []

    def read(self, spark, table):
        found = self.con.execute(f"SELECT * FROM {table}").to_arrow_table()
        return spark.createDataFrame(found) if found.num_rows else spark.createDataFrame([], self.schemas[table])

    schemas: dict = {}

    def append(self, rows, table):
        self.schemas.setdefault(table, rows.schema)
        given = rows.toArrow()
        self.con.register("given", given)
        self.con.execute(f"CREATE TABLE IF NOT EXISTS {table} AS SELECT * FROM given LIMIT 0")
        self.con.execute(f"INSERT INTO {table} SELECT * FROM given")

    def replace(self, rows, table):
        given = rows.toArrow()
        self.touched.append(given.num_rows)
        self.con.register("given", given)
        self.con.execute(f"CREATE OR REPLACE TABLE {table} AS SELECT * FROM given")

    def execute(self, spark, statements):
        self.con.execute("BEGIN")
        for sql in statements:
            self.con.execute(sql)
        self.con.execute("COMMIT")
