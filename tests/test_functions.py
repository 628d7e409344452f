"""Column functions: URL masks, line clean-up, escaping, dates, attributes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sitemill.functions.attributes import OptionError, format_changefreq, format_priority
from sitemill.functions.dates import format_lastmod, lastmod_with_default, parse_lastmod_text
from sitemill.functions.urls import MaskError, absolute_loc, normalize_line, parse_mask, url_from_template
from sitemill.functions.xml import (
    EMPTY_FILE_BYTES,
    FOOTER_BYTES,
    HEADER_BYTES,
    url_xml,
    url_xml_bytes,
    xml_escape,
)

from .conftest import RUN_TIME


def test_envelope_sizes():
    assert HEADER_BYTES == 100
    assert FOOTER_BYTES == 10
    assert EMPTY_FILE_BYTES == 109


@pytest.mark.parametrize(
    "line, mask, path",
    [
        ("/", "%s", ""),
        ("", "%s", ""),
        ("", "country/%s/", "country//"),
        ("\thelp/\r\n", "%s", "help/"),
        ("перу", "country/%s/", "country/перу/"),
        ("  a b  ", "%s", "a b"),
        ("\x00x\x0b", "%s", "x"),
    ],
)
def test_line_paths(spark, line, mask, path):
    df = spark.createDataFrame([(line,)], "line string")
    got = df.select(url_from_template(normalize_line(F.col("line")), mask).alias("p")).first().p
    assert got == path


@pytest.mark.parametrize(
    "value, mask, path",
    [
        (42, "p/%05d", "p/00042"),
        (42, "%d.html", "42.html"),
        (7, "partner/offer/%012d.html", "partner/offer/000000000007.html"),
        (1234567890123, "%05d", "1234567890123"),
        (5, "a%%20b/%s", "a%20b/5"),
        (5, "%1$s/x", "5/x"),
        (None, "country/%s/", "country//"),
        (None, "p/%05d", "p/"),
    ],
)
def test_masks(spark, value, mask, path):
    df = spark.createDataFrame([(value,)], "v bigint")
    assert df.select(url_from_template(F.col("v"), mask).alias("p")).first().p == path


def test_string_id_through_integer_mask(spark):
    df = spark.createDataFrame([("17",), ("x",)], "v string")
    got = [r.p for r in df.select(url_from_template(F.col("v"), "%03d").alias("p")).collect()]
    assert got == ["017", "000"]


@pytest.mark.parametrize("mask", ["%x", "a%20b", "%5s", "100%"])
def test_bad_masks_rejected(mask):
    with pytest.raises(MaskError):
        parse_mask(mask)


def test_sql_id_slash_kept(spark):
    df = spark.createDataFrame([("/",)], "v string")
    loc = absolute_loc(url_from_template(F.col("v"), "%s"), "http://www.example.com/")
    assert df.select(loc.alias("l")).first().l == "http://www.example.com//"


def test_escaping(spark):
    df = spark.createDataFrame([('a?x=1&y="2"<>\r\'&amp;',)], "v string")
    got = df.select(xml_escape(F.col("v")).alias("e")).first().e
    assert got == "a?x=1&amp;y=&quot;2&quot;&lt;&gt;&#13;'&amp;amp;"


def test_entry_example_is_171_bytes(spark):
    df = spark.createDataFrame(
        [("http://www.example.com/price/1.html", "2014-01-01T01:00:00+00:00", "daily", "0.9")],
        "loc string, lastmod string, changefreq string, priority string",
    )
    parts = [F.col(c) for c in df.columns]
    r = df.select(url_xml(*parts).alias("x"), url_xml_bytes(*parts).alias("b")).first()
    assert r.b == 171 == len(r.x.encode())
    assert r.x == (
        " <url>\n  <loc>http://www.example.com/price/1.html</loc>\n"
        "  <lastmod>2014-01-01T01:00:00+00:00</lastmod>\n  <changefreq>daily</changefreq>\n"
        "  <priority>0.9</priority>\n </url>\n"
    )


def test_optional_lines_left_out(spark):
    df = spark.createDataFrame([("http://x/ü&", "2024-02-01", None, None)], "l string, d string, c string, p string")
    parts = [F.col(c) for c in df.columns]
    r = df.select(url_xml(*parts).alias("x"), url_xml_bytes(*parts).alias("b")).first()
    assert "changefreq" not in r.x and "priority" not in r.x
    assert r.b == len(r.x.encode("utf-8"))


DATES = [
    ("2014-01-01 01:00:00", "2014-01-01T01:00:00+00:00"),
    ("1388538000", "2014-01-01T01:00:00+00:00"),
    ("2014-03-01", "2014-03-01T00:00:00+00:00"),
    ("2014-03-01T10:00:00+03:00", "2014-03-01T07:00:00+00:00"),
    ("2016-01-09T00:08:17Z", "2016-01-09T00:08:17+00:00"),
    ("2014-03-01T10:00:00", "2014-03-01T10:00:00+00:00"),
    (" 2023-11-11 04:27:51 ", "2023-11-11T04:27:51+00:00"),
    ("20140101", "1970-08-22T02:28:21+00:00"),
    ("0", "2024-02-01T12:00:00+00:00"),
    ("", "2024-02-01T12:00:00+00:00"),
    (None, "2024-02-01T12:00:00+00:00"),
    ("00", "1970-01-01T00:00:00+00:00"),
    (" 0", "1970-01-01T00:00:00+00:00"),
    ("junk", "1970-01-01T00:00:00+00:00"),
    ("0000-00-00 00:00:00", "1970-01-01T00:00:00+00:00"),
    ("2019-13-01", "1970-01-01T00:00:00+00:00"),
    ("31.12.2019", "1970-01-01T00:00:00+00:00"),
    ("99999999999999", "1970-01-01T00:00:00+00:00"),
    ("123\n", "1970-01-01T00:00:00+00:00"),
]


@pytest.mark.parametrize("raw, iso", DATES)
def test_lastmod_rules(spark, raw, iso):
    df = spark.createDataFrame([(raw,)], "raw string")
    col = lastmod_with_default(F.col("raw"), df.schema["raw"].dataType, RUN_TIME)
    r = df.select(format_lastmod(col, "iso8601").alias("iso"), format_lastmod(col, "Y-m-d").alias("day")).first()
    assert r.iso == iso
    assert r.day == iso[:10]


def test_parse_keeps_null(spark):
    df = spark.createDataFrame([(None,)], "raw string")
    assert df.select(parse_lastmod_text(F.col("raw")).alias("t")).first().t is None


def test_wall_clock_columns_read_as_utc(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 5, 6, 7, 8, 9),)], "t timestamp_ntz")
    col = lastmod_with_default(F.col("t"), df.schema["t"].dataType, RUN_TIME)
    assert df.select(format_lastmod(col).alias("x")).first().x == "2020-05-06T07:08:09+00:00"


@pytest.mark.parametrize(
    "value, printed",
    [(None, "0.5"), ("", None), ("0", None), ("0.0", None), ("0.90", "0.9"), ("1.0", "1"), ("1", "1"), ("0.25", "0.25")],
)
def test_priority_printing(value, printed):
    assert format_priority(value) == printed


@pytest.mark.parametrize("value", ["1.5", "-0.1", "high"])
def test_bad_priority(value):
    with pytest.raises(OptionError):
        format_priority(value)


def test_changefreq():
    assert format_changefreq(None) == "never"
    assert format_changefreq("") is None
    assert format_changefreq("daily") == "daily"
    with pytest.raises(OptionError):
        format_changefreq("Daily")
