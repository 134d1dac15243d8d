"""JDBC database access and column type mappings for published tables."""

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, lit

from musterbook.functions.logic import any_of, null_to_false
from musterbook.sources.layout import Layout, LayoutError, quoted

TEXT_WIDTH = 255
INT_RANGE = (-(2**31), 2**31 - 1)

_JDBC_PARTITION_COLUMNS = ("pers_nbr", "start_date", "cert_date")


@dataclass(frozen=True)
class Dialect:
    """A database's SQL types for strings of up to ``TEXT_WIDTH`` code points, 32-bit integers and doubles."""

    text: str = f"VARCHAR({TEXT_WIDTH})"
    integer: str = "INTEGER"
    double: str = "DOUBLE PRECISION"

    def column_types(self, layout: Layout) -> dict[str, str]:
        """Map each column to its database type. Decimal and date types are preserved."""
        type_map = {
            "string": self.text,
            "int": self.integer,
            "bigint": self.integer,
            "double": self.double,
        }
        type_map |= {
            dtype: dtype.upper()
            for dtype in layout.values()
            if dtype == "date" or dtype.startswith("decimal")
        }
        if unsupported := [
            f"{name} ({dtype})"
            for name, dtype in layout.items()
            if dtype not in type_map
        ]:
            raise LayoutError(
                f"No database type is known for {', '.join(unsupported)}."
            )
        return {name: type_map[dtype] for name, dtype in layout.items()}


# Dialects with non-standard types, keyed by JDBC subprotocol.
_DIALECTS = {
    "oracle": Dialect(f"VARCHAR2({TEXT_WIDTH} CHAR)", "NUMBER(10)", "BINARY_DOUBLE"),
    "sqlserver": Dialect(
        f"NVARCHAR({2 * TEXT_WIDTH})", "INT", "FLOAT"
    ),  # A code point may need two UTF-16 code units.
}


def is_jdbc_url(location: str) -> bool:
    """Return whether a location is a JDBC URL rather than a directory path."""
    return str(location).startswith("jdbc:")


def build_overflow_checks(layout: Layout) -> dict[str, Column]:
    """Build an overflow predicate for each column whose database type is narrower than its Spark type."""
    checks = {
        "string": lambda value: length(value) > TEXT_WIDTH,
        "bigint": lambda value: ~value.between(*INT_RANGE),
    }
    return {
        name: checks[dtype](col(name))
        for name, dtype in layout.items()
        if dtype in checks
    }


def exceeds_column_limits(layout: Layout) -> Column:
    """Return a predicate that is true when any check from ``build_overflow_checks`` detects an overflow.

    Code points are counted only for rows in which some string's byte length exceeds the limit.
    """
    byte_lengths = (
        f"octet_length({quoted(name)})"
        for name, dtype in layout.items()
        if dtype == "string"
    )
    has_long_string = (
        expr(f"greatest({', '.join(['0', '0', *byte_lengths])})") > TEXT_WIDTH
    )
    checks = build_overflow_checks(layout)
    string_checks = [
        checks.pop(name) for name, dtype in layout.items() if dtype == "string"
    ]
    return null_to_false(
        any_of(
            [has_long_string & any_of([lit(False), *string_checks]), *checks.values()]
        )
    )


class Database:
    """Client for the database at a JDBC ``url``. ``options`` are Spark JDBC options, such as ``user`` and ``driver``.

    Executors read and write rows directly, using at most ``connections`` connections per table.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        connections: int = 16,
    ):
        self.spark = spark
        self.url = url
        self.options = dict(options or {})
        self.connections = connections
        self.dialect = _DIALECTS.get(url.split(":")[1], Dialect())

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self._load(query=sql)

    def read(self, table: str) -> DataFrame:
        """Read a table or view over a single connection. The schema is resolved without fetching any rows."""
        return self._load(dbtable=table)

    def read_in_ranges(self, table: str) -> DataFrame:
        """Read a source table in parallel, range-partitioned by appointment number or date if it has such a column."""
        df = self.read(table)
        column = next(
            (
                name
                for name in _JDBC_PARTITION_COLUMNS
                if name in map(str.lower, df.columns)
            ),
            None,
        )
        if column is None:
            return df
        lower, upper = self.query(
            f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {table}"
        ).first()
        if lower is None:
            return df
        if column == "pers_nbr":
            lower, upper = int(lower), int(upper)
        partition_options = {
            "partitionColumn": column,
            "lowerBound": str(lower),
            "upperBound": str(upper),
        }
        return self._load(
            dbtable=table, numPartitions=self.connections, **partition_options
        )

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows to a table. Each task commits independently, so task retries may insert duplicates."""
        options = {
            "numPartitions": self.connections,
            "batchsize": 10_000,
            **self.options,
        }
        df.write.save(
            format="jdbc", mode="append", url=self.url, dbtable=table, **options
        )

    def has_table(self, table: str) -> bool:
        """Return whether a table or view exists and is readable."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            try:
                jdbc_statement.execute(f"SELECT 1 FROM {table} WHERE 1 = 0")
            except Py4JJavaError:
                return False
        return True

    def transact(self, *statements: str) -> None:
        """Execute statements in a single transaction, rolling back on failure."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    jdbc_statement.execute(sql)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _load(self, **options) -> DataFrame:
        return self.spark.read.load(
            format="jdbc",
            url=self.url,
            **{"fetchsize": 10_000, **self.options, **options},
        )

    @contextmanager
    def _connect(self) -> Iterator:
        jvm = self.spark._jvm
        if "driver" in self.options:
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self.options["driver"]
            )
        properties = jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, str(value))
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection
