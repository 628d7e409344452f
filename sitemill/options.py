"""Site and section options.

A site job is a :class:`Site` (global settings) plus an ordered list of
:class:`Section` objects, one per class of pages. Sections can be written by
hand or read from a section table with :func:`sections_from_table`, whose
columns carry the same names as the options here.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from .functions.attributes import (
    OptionError,
    changefreq_is_valid,
    format_changefreq,
    format_priority,
    parse_priority,
)
from .functions.urls import mask_is_valid

SOURCES = ("sql", "file", "root", "frame", "csv")
NOW_MARKER = "NOW()"
ROOT_SECTION = "root"
# Sections in one index beyond which the sitemap protocol is exceeded.
PROTOCOL_MAX_INDEX_ENTRIES = 50_000
PROTOCOL_MAX_FILE_URLS = 50_000
PROTOCOL_MAX_FILE_BYTES = 52_428_800
PROTOCOL_MAX_LOC_LENGTH = 2_048


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


@dataclass(frozen=True)
class Site:
    """Global options of a sitemap build.

    ``now`` is the one run time used for missing dates, ``NOW()`` sections,
    file and root sections and the index date; set it for reproducible runs.
    """

    site_href: str = "http://www.example.com/"
    sitemaps_href: str = "http://www.example.com/sitemaps/"
    limit_urls: int = 50_000
    limit_bytes: int = 50_000_000
    use_gzip: bool = True
    date_format: str = "iso8601"
    separator: str = "-"
    include_root_page: bool = True
    root_radical: str = ROOT_SECTION
    index_name: str = "sitemap.xml"
    now: dt.datetime = field(default_factory=_utc_now)

    input_dir: str | None = None  # what "$" stands for in paths of sections

    def __post_init__(self):
        if self.limit_urls < 1:
            raise OptionError("limit_urls must be at least 1")
        from .functions.xml import HEADER_BYTES

        if self.limit_bytes <= HEADER_BYTES:
            raise OptionError(f"limit_bytes must exceed the {HEADER_BYTES}-byte header")

    def with_(self, **changes) -> "Site":
        return replace(self, **changes)


@dataclass(frozen=True, eq=False)
class Section:
    """One class of pages.

    ``source`` is ``sql`` (rows of ``data_query`` over the Spark catalog),
    ``file`` (lines of a path list), ``root`` (the bare site address),
    ``frame`` (a DataFrame passed in ``frame``) or ``csv`` (CSV files with a
    header at ``path``). ``order_by`` is a Spark SQL ORDER BY list over the
    source's columns; the id and then lastmod break ties.

    ``changefreq_expr`` and ``priority_expr`` are optional SQL expressions
    over the source's columns that give per-row values instead of the
    section constants. ``carry`` names source columns kept on every entry.
    """

    name: str
    section_no: int
    source: str = "sql"
    enabled: bool | None = None
    radical: str | None = None
    count_query: str | None = None
    count_field: str | None = None
    data_query: str | None = None
    id_column: str | None = None
    lastmod_column: str | None = None
    list_name: str | None = None
    order_by: str | None = None
    url_location: str | None = None
    url_priority: str | None = None
    url_changefreq: str | None = None
    use_gzip: bool | None = None
    site_href: str | None = None
    storage: str | None = None
    date_format: str | None = None
    path: str | None = None
    csv_schema: str | None = None
    csv_multiline: bool = False  # quoted line breaks; each file is then one task
    frame: DataFrame | None = None
    changefreq_expr: str | None = None
    priority_expr: str | None = None
    carry: tuple[str, ...] = ()

    # Effective values, with the fallbacks of an empty option.
    def effective_radical(self) -> str:
        return self.radical if self.radical else self.name

    def effective_site_href(self, site: Site) -> str:
        return self.site_href if self.site_href else site.site_href

    def effective_gzip(self, site: Site) -> bool:
        return site.use_gzip if self.use_gzip is None else bool(self.use_gzip)

    def effective_storage(self) -> str:
        """Folder of the section's files relative to the output folder."""
        if not self.storage:
            return ""
        return self.storage.strip("/") + "/"

    def effective_path(self, site: Site) -> str | None:
        """``path``, with a leading ``$`` standing for the site's input folder."""
        if self.path and self.path.startswith("$/") and site.input_dir:
            return site.input_dir.rstrip("/") + self.path[1:]
        return self.path

    def effective_date_format(self, site: Site) -> str:
        return self.date_format or site.date_format

    def effective_mask(self) -> str:
        return self.url_location if self.url_location is not None else "%s"

    def lastmod_is_now(self) -> bool:
        if self.source in ("file", "root"):
            return True
        col = self.lastmod_column
        return col is None or col.strip().upper() == NOW_MARKER

    def printed_changefreq(self) -> str | None:
        return format_changefreq(self.url_changefreq)

    def printed_priority(self) -> str | None:
        return format_priority(self.url_priority)

    def file_name(self, file_no: int, site: Site) -> str:
        suffix = ".xml.gz" if self.effective_gzip(site) else ".xml"
        return f"{self.effective_radical()}{site.separator}{file_no}{suffix}"

    def has_source(self) -> bool:
        """A supported source, with what it reads from when no query does."""
        needed = {"frame": self.frame, "csv": self.path}
        return self.source in SOURCES and needed.get(self.source, "") is not None

    def is_runnable(self) -> bool:
        """Enabled (null counts as enabled) with a supported source."""
        return self.enabled is not False and self.has_source()

    def with_(self, **changes) -> "Section":
        return replace(self, **changes)


def root_section(site: Site, section_no: int) -> Section:
    """The site root as its own section: priority 1, always."""
    return Section(
        name=ROOT_SECTION,
        section_no=section_no,
        source="root",
        enabled=True,
        radical=site.root_radical,
        url_location="",
        url_priority="1",
        url_changefreq="always",
        lastmod_column=NOW_MARKER,
    )


def _opt_bool(value) -> bool | None:
    if value is None:
        return None
    return bool(int(value))


# Columns of a section table, as read by sections_from_table.
SECTION_TABLE_COLUMNS = (
    "section",
    "section_no",
    "enabled",
    "source",
    "radical",
    "count_query",
    "count_field",
    "data_query",
    "id_column",
    "lastmod_column",
    "list_name",
    "order_by",
    "url_location",
    "url_priority",
    "url_changefreq",
    "use_gzip",
    "site_href",
    "storage",
)


def sections_from_table(table: DataFrame) -> list[Section]:
    """Read a section table (one row per section) into Section objects.

    A section table is configuration and is read to the driver, whole.
    """
    present = [c for c in SECTION_TABLE_COLUMNS if c in table.columns]
    rows = table.select(*present).collect()
    sections = []
    for r in rows:
        d = r.asDict()
        sections.append(
            Section(
                name=d["section"],
                section_no=int(d["section_no"]),
                source=d.get("source") or "",
                enabled=_opt_bool(d.get("enabled")),
                radical=d.get("radical"),
                count_query=d.get("count_query"),
                count_field=d.get("count_field"),
                data_query=d.get("data_query"),
                id_column=d.get("id_column"),
                lastmod_column=d.get("lastmod_column"),
                list_name=d.get("list_name"),
                order_by=d.get("order_by"),
                url_location=d.get("url_location"),
                url_priority=d.get("url_priority"),
                url_changefreq=d.get("url_changefreq"),
                use_gzip=_opt_bool(d.get("use_gzip")),
                site_href=d.get("site_href"),
                storage=d.get("storage"),
            )
        )
    return sorted(sections, key=lambda s: s.section_no)


@dataclass(frozen=True)
class Problem:
    section: str
    problem: str
    detail: str = ""


# Problems that stop a build; the others are fallbacks or skips.
FATAL_PROBLEMS = ("bad_priority", "bad_changefreq", "bad_mask", "missing_option", "name_clash")


def check_sections(sections: list[Section]) -> list[Problem]:
    """Every problem or fallback of every section, in section order.

    Only enabled sections with a supported source are checked for option
    errors; disabled and skipped ones are only reported as such.
    """
    problems: list[Problem] = []
    targets: dict[tuple[str, str], list[str]] = {}
    for s in sections:
        if s.enabled is None:
            problems.append(Problem(s.name, "enabled_missing", "no enabled option; the section runs"))
        elif s.enabled is False:
            problems.append(Problem(s.name, "disabled"))
        if not s.has_source():
            problems.append(Problem(s.name, "unknown_source", f"source {s.source!r} is skipped"))
        if not s.radical:
            problems.append(Problem(s.name, "empty_radical", "the section name is used"))
        if s.url_priority not in (None, "") and parse_priority(s.url_priority) is None:
            problems.append(Problem(s.name, "bad_priority", repr(s.url_priority)))
        if not changefreq_is_valid(s.url_changefreq):
            problems.append(Problem(s.name, "bad_changefreq", repr(s.url_changefreq)))
        if s.source in ("sql", "file", "frame", "csv") and not mask_is_valid(s.url_location):
            problems.append(Problem(s.name, "bad_mask", repr(s.url_location)))
        if s.source == "sql" and (not s.data_query or not s.id_column):
            problems.append(Problem(s.name, "missing_option", "sql needs data_query and id_column"))
        if s.source == "file" and not (s.list_name or s.path):
            problems.append(Problem(s.name, "missing_option", "file needs list_name"))
        if s.is_runnable():
            targets.setdefault((s.effective_storage(), s.effective_radical()), []).append(s.name)
    for names in targets.values():
        if len(names) > 1:
            for n in names:
                problems.append(Problem(n, "name_clash", "sections share storage and radical: " + ", ".join(names)))
    return problems


def runnable_sections(sections: list[Section], site: Site) -> list[Section]:
    """Validate, then keep the sections that run, in order, plus root.

    Raises :class:`OptionError` on a problem that would give wrong files.
    """
    problems = check_sections(sections)
    fatal = [p for p in problems if p.problem in FATAL_PROBLEMS]
    run = [s for s in sections if s.is_runnable()]
    runnable_names = {s.name for s in run}
    fatal = [p for p in fatal if p.section in runnable_names]
    if fatal:
        raise OptionError("; ".join(f"{p.section}: {p.problem} {p.detail}".strip() for p in fatal))
    if site.include_root_page:
        next_no = max((s.section_no for s in sections), default=0) + 1
        root = root_section(site, next_no)
        clash = [s.name for s in run if (s.effective_storage(), s.effective_radical()) == ("", root.effective_radical())]
        if clash:
            raise OptionError(f"root files clash with section {clash[0]}")
        run.append(root)
    return run
