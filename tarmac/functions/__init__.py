"""Column-to-Column helpers built from Spark's built-in expressions."""

from tarmac.functions.arrays import checked_dot, exact_dot, fits_long, has_null_entry
from tarmac.functions.parsing import (
    csv_fields,
    first_naive_field,
    is_digits,
    is_readable_or_missing,
    naive_split,
    strict_int,
    strip_outer_quotes,
    unquote_field,
)
from tarmac.functions.scalars import (
    clamp_non_negative,
    integer_divide,
    late_minutes,
    null_flags,
    upper_or_null,
)

__all__ = [
    "checked_dot",
    "clamp_non_negative",
    "csv_fields",
    "exact_dot",
    "first_naive_field",
    "fits_long",
    "has_null_entry",
    "integer_divide",
    "is_digits",
    "is_readable_or_missing",
    "late_minutes",
    "naive_split",
    "null_flags",
    "strict_int",
    "strip_outer_quotes",
    "unquote_field",
    "upper_or_null",
]
