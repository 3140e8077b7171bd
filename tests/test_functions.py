"""Column helpers on hand-built rows, odd values included."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarmac.functions import (
    checked_dot,
    clamp_non_negative,
    csv_fields,
    integer_divide,
    is_readable_or_missing,
    naive_split,
    strict_int,
    strip_outer_quotes,
    upper_or_null,
)


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_strict_int_accepts_only_signed_digits(spark):
    values = ["5", " 5", "5  ", "-12", "0", "-0", "NA", "", None, "12.5", "1e2", "7 min",
              "N/A", "--", "\t5", "+5", "99999999999", "ArrDelay"]
    got = [r[0] for r in one_column(spark, values).select(strict_int("v")).collect()]
    assert got == [5, 5, 5, -12, 0, 0] + [None] * 12


def test_readable_or_missing(spark):
    values = ["5", " -3 ", "NA", " NA", "", "  ", None, "N/A", "12.5", "na"]
    got = [r[0] for r in one_column(spark, values).select(is_readable_or_missing("v")).collect()]
    assert got == [True, True, True, True, True, True, True, False, False, False]


def test_naive_split_drops_trailing_empties(spark):
    values = ["N1,,,", "a,,b", "", ",,,", '"A,B",c', "x"]
    got = [r[0] for r in one_column(spark, values).select(naive_split("v")).collect()]
    assert got == [["N1"], ["a", "", "b"], [], [], ['"A', 'B"', "c"], ["x"]]


def test_csv_fields_honour_quotes(spark):
    values = [
        '"AAA","Charlie, Regional",x',
        '"EXN","The ""Danka"" County",y',
        "MDR,plain,,",
        "",
        '"",""""',
        'ab"c,d',
    ]
    got = [r[0] for r in one_column(spark, values).select(csv_fields("v")).collect()]
    assert got == [
        ["AAA", "Charlie, Regional", "x"],
        ["EXN", 'The "Danka" County', "y"],
        ["MDR", "plain", "", ""],
        [""],
        ["", '"'],
        ['ab"c', "d"],
    ]


def test_strip_outer_quotes_once_per_side(spark):
    values = ['"AAA"', '"""A"', "AAA", '"', '""', '"A', 'A"', None, ' "A" ']
    got = [r[0] for r in one_column(spark, values).select(strip_outer_quotes("v")).collect()]
    assert got == ["AAA", '""A', "AAA", "", "", "A", "A", None, ' "A" ']


def test_clamp_keeps_null(spark):
    got = [r[0] for r in one_column(spark, [-5, 0, 7, None], "int").select(clamp_non_negative("v")).collect()]
    assert got == [0, 0, 7, None]


def test_integer_divide_truncates_toward_zero(spark):
    df = one_column(spark, [-61, -59, 119, 0, -120, None], "int")
    got = [r[0] for r in df.select(integer_divide("v", F.lit(60))).collect()]
    assert got == [-1, 0, 1, 0, -2, None]


def test_upper_or_null_blank_rules(spark):
    # Made-up words covering blanks, a no-break space and full case mappings.
    values = [None, "", " \t\r\n", " ", "val", " padded ", "straße", "ﬁne", "ǆ"]
    got = [r[0] for r in one_column(spark, values).select(upper_or_null("v")).collect()]
    assert got == [None, None, None, " ", "VAL", " PADDED ", "STRASSE", "FINE", "Ǆ"]


def test_checked_dot_shapes_and_limits(spark):
    big = 2**31 - 1
    rows = [
        (1, [1, 2], [3, 4]),
        (2, [], []),
        (3, [1, 2, 3], [1, 2]),
        (4, None, [1]),
        (5, [1, None], [1, 1]),
        (6, [big, big], [big, big]),
        (7, [-(2**31)] * 3, [-(2**31)] * 3),
    ]
    df = spark.createDataFrame(rows, "id long, a array<int>, b array<int>")
    dot, ok = checked_dot("a", "b")
    got = {r.id: (r.dot, r.ok) for r in df.select("id", dot.alias("dot"), ok.alias("ok")).collect()}
    assert got[1] == (11, True)
    assert got[2] == (0, True)
    assert got[3] == (None, False)
    assert got[4] == (None, False)
    assert got[5] == (None, False)
    assert got[6] == (2 * big * big, True)
    assert got[7] == (None, False)  # 3 * 2**62 exceeds the 64-bit range


def test_csv_fields_survive_long_and_odd_quoting(spark):
    from pyspark.sql import functions as F

    from tarmac.functions.parsing import csv_fields, naive_split, strict_int

    # Made-up lines: a very long field, many doubled quotes, text after a closing quote.
    cases = [
        ('"' + "a," * 100_000 + '",x', ["a," * 100_000, "x"]),
        ('"' + '""' * 50_000 + '",x', ['"' * 50_000, "x"]),
        ('"AAA" ,x', ["AAA ", "x"]),
        ('"a"",b",c', ['a",b', "c"]),
    ]
    got = spark.createDataFrame([(line,) for line, _ in cases], "line string").select(csv_fields("line")).collect()
    assert [row[0] for row in got] == [want for _, want in cases]
    ends = spark.range(1).select(strict_int(F.lit("5\n")), naive_split(F.lit("N1,,,\r"))).first()
    assert tuple(ends) == (None, ["N1", "", "", "\r"])
