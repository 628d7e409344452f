"""Database reads: connection options per driver and chunked id ranges.

No database runs here; the options Spark's JDBC reader gets are checked."""

from __future__ import annotations

import pytest

from sitemill.functions.attributes import OptionError
from sitemill.sources.jdbc import Connection, chunked_options


def test_mysql_sets_charset_and_others_do_not():
    # Made-up connection details for the test.
    my = Connection("mysqli", "db.local", 3306, "site", "reader", "secret-for-test")
    assert my.url() == "jdbc:mysql://db.local:3306/site"
    assert my.options()["sessionInitStatement"] == "SET NAMES utf8 COLLATE utf8_unicode_ci"
    pg = Connection("pgsql", "db.local", 5432, "site")
    assert pg.url() == "jdbc:postgresql://db.local:5432/site"
    assert "sessionInitStatement" not in pg.options()
    lite = Connection("sqlite", "/var/site.db")
    assert lite.url() == "jdbc:sqlite:/var/site.db"


def test_unknown_driver_fails_before_reading():
    with pytest.raises(OptionError):
        Connection("oracle", "db.local")


def test_chunked_reads_use_key_ranges():
    conn = Connection("pgsql", "db.local", 5432, "site")
    opts = chunked_options(conn, "SELECT id, lastmod FROM price_offers WHERE actual = 1", "id", 8, 1, 9500)
    assert opts["dbtable"].startswith("(SELECT id, lastmod FROM price_offers WHERE actual = 1)")
    assert (opts["partitionColumn"], opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == ("id", "1", "9500", "8")
    assert "query" not in opts
    with pytest.raises(OptionError):
        chunked_options(conn, "SELECT 1", "id", 0, 1, 2)
