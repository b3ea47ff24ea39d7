"""An external SQL database as a warehouse, reached through JDBC.

Spark reads and writes the tables in parallel; the few statements that merge staged
changes into a table run in the database itself, in one transaction.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

#: Environment variables with the connection's settings: needed ones, then optional ones.
NEEDED = {"WAREHOUSE_URL": "url", "WAREHOUSE_USER": "user", "WAREHOUSE_PASSWORD": "password"}
OPTIONAL = {"WAREHOUSE_DRIVER": "driver", "WAREHOUSE_SCHEMA": "schema"}


def database_settings(environment: Mapping[str, str]) -> dict[str, str] | None:
    """Connection settings, or None where no variable names a database.

    Raises ``ValueError`` when some are given and a needed one is missing or empty.
    """
    names = {**NEEDED, **OPTIONAL}
    given = {names[name]: environment[name] for name in names if environment.get(name)}
    if not given:
        return None
    missing = [name for name, setting in NEEDED.items() if setting not in given]
    if missing:
        raise ValueError(f"the warehouse needs {', '.join(missing)}")
    return given


def _quoted(names: Sequence[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)


def merge_statements(table: str, staged: str, keys: Sequence[str], columns: Sequence[str]) -> list[str]:
    """SQL that replaces the rows of ``table`` whose keys are in ``staged``; null keys match each other.

    ``staged`` has the same columns and ``CHANGE``; rows marked as deleted aren't put back.
    """
    same = " AND ".join(
        f'({staged}."{key}" = {table}."{key}" OR ({staged}."{key}" IS NULL AND {table}."{key}" IS NULL))' for key in keys
    )
    return [
        f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staged} WHERE {same})",
        f"INSERT INTO {table} ({_quoted(columns)}) SELECT {_quoted(columns)} FROM {staged} WHERE \"CHANGE\" <> 'deleted'",
    ]


class Database:
    """A connection's settings, and what the loader does with them."""

    def __init__(self, settings: Mapping[str, str]) -> None:
        self.settings = dict(settings)

    def name(self, table: str) -> str:
        schema = self.settings.get("schema")
        return f"{schema}.{table}" if schema else table

    def _options(self, table: str) -> dict[str, str]:
        options = {k: v for k, v in self.settings.items() if k != "schema"}
        return {**options, "dbtable": self.name(table)}

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.format("jdbc").options(**self._options(table)).load()

    def append(self, rows: DataFrame, table: str) -> None:
        """Add rows; a missing table is created."""
        rows.write.format("jdbc").options(**self._options(table)).mode("append").save()

    def replace(self, rows: DataFrame, table: str) -> None:
        rows.write.format("jdbc").options(**self._options(table)).mode("overwrite").save()

    def execute(self, spark: SparkSession, statements: Sequence[str]) -> None:
        """Run statements in one transaction: all of them take effect, or none."""
        jvm = spark.sparkContext._jvm
        login = jvm.java.util.Properties()
        for name in ("user", "password"):
            login.setProperty(name, self.settings[name])
        if "driver" in self.settings:
            loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
            driver = loader.loadClass(self.settings["driver"]).getDeclaredConstructor().newInstance()
            connection = driver.connect(self.settings["url"], login)
        else:
            connection = jvm.java.sql.DriverManager.getConnection(self.settings["url"], login)
        try:
            connection.setAutoCommit(False)
            for sql in statements:
                connection.createStatement().executeUpdate(sql)
            connection.commit()
        finally:
            connection.close()  # without a commit, this takes the statements back
