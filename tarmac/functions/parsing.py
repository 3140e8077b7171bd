"""Text-to-value parsing for delivered flight and lookup lines.

All helpers are Column-to-Column and built from Spark's own expressions, so they
stay inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number as delivered: an optional minus sign and ASCII digits.
SIGNED_DIGITS = r"\A-?[0-9]+\z"
# Only ASCII digits, as in a year or a month field.
DIGITS = r"\A[0-9]+\z"
# One CSV field after a separating comma: a double-quoted field ("" stands for
# a quote inside it) with what follows its closing quote, or an unquoted run of
# non-comma characters. Possessive runs need no stack, however long the field.
CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'
# The content of a quoted field, and what follows its closing quote.
QUOTED_FIELD = r'(?s)\A"([^"]*+(?:""[^"]*+)*+)"([^"]*+.*)\z'
# The text used for a missing value in the on-time files.
MISSING_TEXT = "NA"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c: Column | str) -> Column:
    """The field as an INT when, trimmed of spaces, it is an optional '-' and digits.

    Anything else (``NA``, empty, header text, ``12.5``, ``7 min``) and values
    beyond the INT range give NULL. Only the space character is trimmed; a tab
    makes the text unreadable.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(SIGNED_DIGITS), t.try_cast("int"))


def is_digits(c: Column | str) -> Column:
    """True when the field, trimmed of spaces, is one or more ASCII digits."""
    return F.coalesce(F.trim(_col(c)).rlike(DIGITS), F.lit(False))


def is_readable_or_missing(c: Column | str) -> Column:
    """True when a delay field is a whole number, ``NA``, empty or NULL (trimmed).

    This is the load rule for delay columns: missing values are accepted, while
    text such as ``N/A`` or ``12.5`` makes the line unreadable.
    """
    t = F.trim(_col(c))
    return t.isNull() | t.rlike(SIGNED_DIGITS) | t.isin(MISSING_TEXT, "")


def naive_split(c: Column | str) -> Column:
    """Split at every comma, quotes being ordinary characters; trailing empty fields go.

    ``'N1,,,'`` gives ``['N1']``; a line of only commas, or an empty line, gives
    an empty array.
    """
    stripped = F.regexp_replace(_col(c), r",+\z", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, ",", -1)
    )


def csv_fields(c: Column | str) -> Column:
    """Split a CSV line into its fields, honouring double-quote quoting.

    Commas inside double quotes do not split; the surrounding quotes of a quoted
    field are removed and a doubled quote inside it becomes one quote. Fields
    are not trimmed. An empty line gives one empty field.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), _col(c)), F.lit(CSV_FIELD), 1)
    return F.transform(raw, unquote_field)


def unquote_field(f: Column) -> Column:
    """Remove the quotes of a quoted CSV field and undouble inner quotes; text after the closing quote stays."""
    inner = F.replace(F.regexp_extract(f, QUOTED_FIELD, 1), F.lit('""'), F.lit('"'))
    return F.when(f.rlike(QUOTED_FIELD), F.concat(inner, F.regexp_extract(f, QUOTED_FIELD, 2))).otherwise(f)


def strip_outer_quotes(c: Column | str) -> Column:
    """Remove at most one leading and at most one trailing double quote, independently.

    Inner quotes and spaces stay, so ``'\"\"\"A\"'`` gives ``'\"\"A'``.
    """
    no_lead = F.regexp_replace(_col(c), r'\A"', "")
    return F.regexp_replace(no_lead, r'"\z', "")


def first_naive_field(c: Column | str) -> Column:
    """The text before the first comma, or the whole text when it has none."""
    return F.substring_index(_col(c), ",", 1)
