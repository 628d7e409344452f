"""URL building: line clean-up, printf-style masks and the site address.

A section's URL mask is a small printf dialect: ``%s`` and ``%1$s`` put the
id in as text, ``%d`` as an integer, ``%0Nd`` as an integer zero-padded to N
digits, and ``%%`` is a literal percent sign. Anything else is rejected when
the mask is read, before any row is touched. The mask is split once on the
driver into literal parts and conversions, and each row's URL is a plain
``concat`` of those parts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of a line of a path list: space, tab, LF,
# CR, NUL and vertical tab.
LINE_TRIM_CHARS = " \t\n\r\x00\x0b"

_CONVERSION = re.compile(r"%(%|1\$s|s|d|0(\d+)d)")


class MaskError(ValueError):
    """A URL mask uses a conversion other than %s, %1$s, %d, %0Nd or %%."""


@dataclass(frozen=True)
class MaskPart:
    kind: str  # "text", "s" or "d"
    text: str = ""
    width: int = 0


def parse_mask(mask: str) -> list[MaskPart]:
    """Split a mask into literal text and id conversions."""
    parts: list[MaskPart] = []
    pos = 0
    for m in _CONVERSION.finditer(mask):
        literal = mask[pos : m.start()]
        if "%" in literal:
            raise MaskError(f"unsupported conversion in URL mask {mask!r}")
        if literal:
            parts.append(MaskPart("text", literal))
        token = m.group(1)
        if token == "%":
            parts.append(MaskPart("text", "%"))
        elif token in ("s", "1$s"):
            parts.append(MaskPart("s"))
        elif token == "d":
            parts.append(MaskPart("d"))
        else:
            parts.append(MaskPart("d", width=int(m.group(2))))
        pos = m.end()
    tail = mask[pos:]
    if "%" in tail:
        raise MaskError(f"unsupported conversion in URL mask {mask!r}")
    if tail:
        parts.append(MaskPart("text", tail))
    return parts


def mask_is_valid(mask: str | None) -> bool:
    if mask is None:
        return False
    try:
        parse_mask(mask)
    except MaskError:
        return False
    return True


def _as_integer_text(id_col: Column, width: int) -> Column:
    number = F.coalesce(id_col.try_cast("bigint"), F.lit(0).cast("bigint"))
    if width:
        return F.format_string(f"%0{width}d", number)
    return number.cast("string")


def url_from_template(id_col: Column, mask: str) -> Column:
    """Fill a mask with the id; a null id gives the empty string."""
    pieces: list[Column] = []
    for part in parse_mask(mask):
        if part.kind == "text":
            pieces.append(F.lit(part.text))
        elif part.kind == "s":
            pieces.append(F.coalesce(id_col.cast("string"), F.lit("")))
        else:
            pieces.append(F.when(id_col.isNull(), F.lit("")).otherwise(_as_integer_text(id_col, part.width)))
    if not pieces:
        return F.lit("")
    return F.concat(*pieces)


def absolute_loc(path: Column, site_href: str) -> Column:
    """The site address followed by the path, joined as text."""
    return F.concat(F.lit(site_href), path)


def normalize_line(line: Column) -> Column:
    """Trim control whitespace at both ends; a lone '/' becomes ''."""
    trimmed = F.btrim(line, F.lit(LINE_TRIM_CHARS))
    return F.when(trimmed == "/", F.lit("")).otherwise(trimmed)
