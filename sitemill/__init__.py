"""sitemill: XML sitemaps from Spark tables of any size.

The main entry points are :class:`Site` and :class:`Section` (the options of
a site job), :func:`plan_site` (entries, file cut and manifest, nothing
written) and :func:`build_site` (files and index written from the
executors, manifest returned).
"""

from .options import Section, Site, check_sections, sections_from_table
from .plans.site import build_site, plan_site

__all__ = ["Section", "Site", "build_site", "check_sections", "plan_site", "sections_from_table"]
__version__ = "0.1.0"
