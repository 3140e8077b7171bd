"""Exact integer arithmetic over array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any sum of INT products of a row-sized array.
EXACT = "decimal(38,0)"
LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_null_entry(a: Column) -> Column:
    """True when the array holds a NULL element (NULL for a NULL array)."""
    return F.exists(a, lambda x: x.isNull())


def fits_long(d: Column) -> Column:
    """True when an exact decimal value lies in the signed 64-bit range."""
    return d.between(F.lit(LONG_MIN).cast(EXACT), F.lit(LONG_MAX).cast(EXACT))


def exact_dot(left: Column | str, right: Column | str) -> Column:
    """Exact dot product of two equal-length integer arrays as DECIMAL(38,0).

    Products are widened before multiplying, so INT-limit entries cannot wrap.
    The caller checks lengths and NULL entries first.
    """
    products = F.zip_with(
        _col(left), _col(right), lambda x, y: x.cast("decimal(10,0)") * y.cast("decimal(10,0)")
    )
    return F.aggregate(
        products, F.lit(0).cast(EXACT), lambda acc, p: (acc + p).cast(EXACT)
    )


def checked_dot(left: Column | str, right: Column | str) -> tuple[Column, Column]:
    """Dot product with a shape check: returns ``(dot BIGINT, ok BOOLEAN)``.

    ``ok`` is false, and ``dot`` NULL, when either array is NULL, the lengths
    differ, an entry is NULL or the exact sum does not fit in 64 bits. Two empty
    arrays give 0.
    """
    left, right = _col(left), _col(right)
    shape_ok = (
        left.isNotNull()
        & right.isNotNull()
        & (F.size(left) == F.size(right))
        & ~has_null_entry(left)
        & ~has_null_entry(right)
    )
    exact = F.when(shape_ok, exact_dot(left, right))
    ok = F.coalesce(shape_ok & fits_long(exact), F.lit(False))
    return F.when(ok, exact.cast("bigint")), ok
