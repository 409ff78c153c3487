"""Token and label handling for free-text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_exact(c, sep: str = ",") -> Column:
    """Split at every ``sep`` keeping empty and trailing tokens; NULL stays NULL.

    ``''`` gives one empty token and ``'a,,b,'`` gives four tokens, the way the
    source systems' string-to-array functions behave.
    """
    return F.split(_col(c), sep, -1)


def strip_ws(c) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalized(c) -> Column:
    """Label compared without case and surrounding white space; accents still matter."""
    return F.lower(strip_ws(c))


def normalized_tokens(c, sep: str = ",") -> Column:
    """Distinct non-empty normalised tokens of a delimited list; NULL list gives NULL."""
    tokens = F.transform(split_exact(c, sep), lambda t: normalized(t))
    return F.array_distinct(F.filter(tokens, lambda t: t != F.lit("")))
