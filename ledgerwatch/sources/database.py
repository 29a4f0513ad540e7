"""Database view creation using Spark's JDBC options and dialects, since its JDBC writer cannot create views."""

from collections.abc import Mapping
from contextlib import closing

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField

from ledgerwatch.schemas import TEXT

# Spark stores strings as CLOBs in these databases. CLOBs are not comparable, so cast to the longest VARCHAR.
_LARGE_OBJECT_URLS = ("jdbc:derby", "jdbc:db2")
_MAX_VARCHAR_LENGTH = 32672


class DatabaseView:
    """A view called ``name`` in the database specified by the JDBC ``options``."""

    def __init__(
        self, spark: SparkSession, name: str, options: Mapping[str, object]
    ) -> None:
        self.name = name
        jdbc_options = {key: str(value) for key, value in options.items()} | {
            "dbtable": name
        }
        jvm_sql = spark._jvm.org.apache.spark.sql
        self._connector = jvm_sql.execution.datasources.jdbc
        self._options = self._connector.JdbcOptionsInWrite(
            spark._jvm.PythonUtils.toScalaMap(jdbc_options)
        )
        self._dialect = jvm_sql.jdbc.JdbcDialects.get(self._options.url())

    def quoted(self, column: str) -> str:
        return self._dialect.quoteIdentifier(column)

    def comparable(self, column: StructField) -> str:
        """Return a SQL expression for a Spark-written column, cast if needed for comparison and grouping."""
        name = self.quoted(column.name)
        if column.dataType == TEXT and self._options.url().startswith(
            _LARGE_OBJECT_URLS
        ):
            return f"CAST({name} AS VARCHAR({_MAX_VARCHAR_LENGTH})) AS {name}"
        return name

    def create(self, query: str) -> None:
        """Create the view from ``query``, unless a view or table with that name already exists."""
        with closing(
            self._dialect.createConnectionFactory(self._options).apply(-1)
        ) as connection:
            if not self._connector.JdbcUtils.tableExists(connection, self._options):
                with closing(connection.createStatement()) as statement:
                    statement.setQueryTimeout(self._options.queryTimeout())
                    statement.executeUpdate(f"CREATE VIEW {self.name} AS {query}")
