"""SQL sections read from a relational database through JDBC.

A site whose pages live in MySQL, PostgreSQL or SQLite keeps its section
queries unchanged: each runs on the database, and Spark reads the result in
ranges of the id column, one task per range, so every row is read exactly
once whatever the number of ranges (Spark's ranges also take the rows below
the first bound, above the last and with a null key). The order of rows in
the database never matters: positions come from the section's own order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.attributes import OptionError
from ..options import Section

# Driver names a site may give, and the JDBC scheme and driver class each uses.
DRIVERS = {
    "mysql": ("mysql", "com.mysql.cj.jdbc.Driver"),
    "mysqli": ("mysql", "com.mysql.cj.jdbc.Driver"),
    "pdo": ("mysql", "com.mysql.cj.jdbc.Driver"),
    "pgsql": ("postgresql", "org.postgresql.Driver"),
    "sqlite": ("sqlite", "org.sqlite.JDBC"),
}


@dataclass(frozen=True)
class Connection:
    """Where a site's database is and how to talk to it."""

    driver: str
    hostname: str = ""
    port: int | None = None
    database: str = ""
    username: str | None = None
    password: str | None = None
    charset: str = "utf8"
    charset_collate: str = "utf8_unicode_ci"
    fetchsize: int = 10_000

    def __post_init__(self):
        if self.driver not in DRIVERS:
            raise OptionError(f"unknown database driver {self.driver!r}; use one of {', '.join(DRIVERS)}")

    @property
    def scheme(self) -> str:
        return DRIVERS[self.driver][0]

    def url(self) -> str:
        if self.scheme == "sqlite":
            # SQLite needs only the driver and the file, given as hostname.
            return f"jdbc:sqlite:{self.hostname}"
        port = f":{self.port}" if self.port else ""
        return f"jdbc:{self.scheme}://{self.hostname}{port}/{self.database}"

    def options(self) -> dict[str, str]:
        opts = {"url": self.url(), "driver": DRIVERS[self.driver][1], "fetchsize": str(self.fetchsize)}
        if self.username is not None:
            opts["user"] = self.username
        if self.password is not None:
            opts["password"] = self.password
        if self.scheme == "mysql":
            # Only MySQL understands the session charset statement; a failing
            # init statement would fail the read on another database.
            opts["sessionInitStatement"] = f"SET NAMES {self.charset} COLLATE {self.charset_collate}"
        return opts


def read_query(spark: SparkSession, conn: Connection, query: str) -> DataFrame:
    """The rows of one query, read by one task."""
    return spark.read.format("jdbc").options(**conn.options()).option("query", query).load()


def chunked_options(conn: Connection, query: str, key: str, chunks: int, lower: int, upper: int) -> dict[str, str]:
    """Options that read ``query`` in ``chunks`` ranges of ``key``."""
    if chunks < 1:
        raise OptionError("chunks must be at least 1")
    opts = conn.options()
    opts.update(
        {
            "dbtable": f"({query}) sitemill_rows",
            "partitionColumn": key,
            "lowerBound": str(lower),
            "upperBound": str(max(upper, lower + 1)),
            "numPartitions": str(chunks),
        }
    )
    return opts


def read_query_chunked(
    spark: SparkSession,
    conn: Connection,
    query: str,
    key: str,
    chunks: int,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """The rows of a query read in ``chunks`` ranges of an integer key.

    Without ``bounds`` the key's range is read first with one small query.
    """
    if bounds is None:
        row = read_query(spark, conn, f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM ({query}) sitemill_rows").first()
        bounds = (int(row["lo"] or 0), int(row["hi"] or 0))
    return spark.read.format("jdbc").options(**chunked_options(conn, query, key, chunks, *bounds)).load()


def count_value_via(spark: SparkSession, conn: Connection, count_query: str, count_field: str) -> int:
    """The named field of the first row of a count query run on the database."""
    rows = read_query(spark, conn, count_query).limit(1).collect()
    return int(rows[0][count_field] or 0) if rows else 0


def sections_via_connection(
    spark: SparkSession, sections: list[Section], conn: Connection, chunks: int = 8, key: str | None = None
) -> list[Section]:
    """SQL sections turned into sections over their query's rows read
    through the connection, in ranges of their id column (or ``key``).

    A count query also runs on the database, and its cap is kept as a
    literal count so that the build applies it the same way.
    """
    out = []
    for s in sections:
        if s.source != "sql" or s.enabled is False:
            out.append(s)
            continue
        rows = read_query_chunked(spark, conn, s.data_query, key or s.id_column, chunks)
        count_query = None
        if s.count_query and s.count_field:
            n = count_value_via(spark, conn, s.count_query, s.count_field)
            count_query = f"SELECT {n} AS {s.count_field}"
        out.append(s.with_(source="frame", frame=rows.select(*[F.col(c) for c in rows.columns]), count_query=count_query))
    return out
