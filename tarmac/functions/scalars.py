"""Small value rules shared by the delay reports and the text clean-up jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as blank: U+0000 to U+0020, as the JVM's String.trim sees them.
NOT_BLANK = r"[^\x00-\x20]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp_non_negative(c: Column | str) -> Column:
    """Negative values become 0; NULL stays NULL (``greatest`` would turn NULL into 0)."""
    c = _col(c)
    return F.when(c < 0, F.lit(0).cast("int")).otherwise(c)


def integer_divide(a: Column | str, b: Column | str) -> Column:
    """Whole-number quotient, truncated toward zero (``-61 div 60 = -1``). BIGINT result."""
    return F.call_function("div", _col(a), _col(b))


def late_minutes(c: Column | str) -> Column:
    """The delay when it is above zero, else NULL, so sums count late minutes only."""
    c = _col(c)
    return F.when(c > 0, c)


def upper_or_null(c: Column | str) -> Column:
    """Upper-case the text with full Unicode case mapping; NULL for NULL or blank text.

    Blank means only characters up to U+0020 (empty included); a no-break space
    is not blank. The text is not trimmed.
    """
    c = _col(c)
    return F.when(c.rlike(NOT_BLANK), F.upper(c))


def null_flags(c: Column | str, default: str = "default") -> dict[str, Column]:
    """Presence tests and a filled value for a nullable column.

    Returns ``is_empty`` (NULL), ``is_defined`` (not NULL) and ``filled`` (the
    value, or ``default`` when NULL).
    """
    c = _col(c)
    return {
        "is_empty": c.isNull(),
        "is_defined": c.isNotNull(),
        "filled": F.coalesce(c, F.lit(default)),
    }
