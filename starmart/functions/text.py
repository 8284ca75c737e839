"""Text normalisation.

``title_case`` capitalises every maximal run of letters (any script) and lower-cases the rest
of that run, leaving other characters alone: ``o'neil`` -> ``O'Neil``, ``north-east`` ->
``North-East``, ``3d tv`` -> ``3D Tv``.  Spark's ``initcap`` only starts words after spaces,
so it would give ``O'neil``.  ``strip_text`` removes leading and trailing whitespace including
tabs and newlines, which ``trim`` keeps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of letters, or runs of anything else; together they cover the whole string.
_PIECES = r"(\p{L}+|\P{L}+)"
# Leading or trailing whitespace, Unicode-aware, plus the ASCII separators 0x1C-0x1F.
_EDGE_SPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of each letter run and lower-case the rest of it."""
    pieces = F.regexp_extract_all(_col(c), F.lit(_PIECES), 1)
    cased = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
        ).otherwise(p),
    )
    return F.when(_col(c).isNotNull(), F.array_join(cased, ""))


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (spaces, tabs, newlines and other Unicode space)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")
