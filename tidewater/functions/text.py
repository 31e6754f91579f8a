"""Text normalization as built-in column expressions.

Spark's ``trim`` strips only U+0020, while exported text is padded with other
Unicode space separators too.  These helpers strip the whole ``Zs`` category
from both ends and leave tabs and other control characters in place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode general category Zs (space separators), all 17 code points:
# U+0020, U+00A0, U+1680, U+2000 to U+200A, U+202F, U+205F, U+3000.
SPACE_SEPARATORS = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space separators; null stays null."""
    return F.btrim(_col(c), F.lit(SPACE_SEPARATORS))


def normalize_lower(c: Column | str) -> Column:
    """Strip surrounding space separators, then lower-case (order statuses)."""
    return F.lower(strip_spaces(c))


def normalize_upper(c: Column | str) -> Column:
    """Strip surrounding space separators, then upper-case (state codes)."""
    return F.upper(strip_spaces(c))
