"""Small hand-made flight, airport and registry tables for edge-case tests.

All rows are invented for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tarmac.sources.flights import FLIGHT_FIELDS

DELIVERED = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
    + [T.StructField(n, T.StringType()) for n in FLIGHT_FIELDS]
)

# (tail_num, arr_delay, dep_delay, origin, dest) per flight; other fields fixed.
FLIGHTS = [
    ("N1", "10", "5", "AAA", "BBB"),
    ("N1", "-4", "-2", "AAA", "CCC"),
    ("N2", "7", "0", "AAA", "BBB"),
    ("N2", "NA", "12", "AAA", "CCC"),
    ("N3", "-3", "3", "BBB", "AAA"),
    ("N3", "0", "NA", "BBB", "AAA"),
    ("N2", "30", "25", "CCC", "AAA"),
    ("N4", "9", "1", "ZZZ", "BBB"),
    ("N5", "4", "NA", "CCC", "BBB"),
    (None, "6", "2", "CCC", "AAA"),
]

AIRPORT_LINES = [
    '"iata","airport","city","state","country","lat","long"',
    '"AAA","Alpha Field","Alpha","AA","USA",10.5,-20.5',
    '"BBB","Bravo Intl","Bravo","BB","USA",11.5,-21.5',
    '"CCC","Charlie, Regional","Charlie","CC","USA",12.5,-22.5',
]

PLANE_LINES = [
    '"N1",t,m,d,x,s,a,e,2000',
    "N2,t,m,d,x,s,a,e,1990",
    "N3,t,m,d,x,s,a,e,2005",
    "N4,t,m,d,x,s,a,e,None",
    "N5",
    "N6,t,m,d,x,s,a,e,0000",
    "N7,,,,,,,,",
]


def flight_row(i: int, tail, arr, dep, origin, dest, src="f.csv", year="2008", month="1", day="1"):
    import datetime as dt

    fields = dict.fromkeys(FLIGHT_FIELDS)
    fields.update(
        year=year, month=month, day_of_month=day, crs_dep_time="900", carrier="ZZ",
        tail_num=tail, arr_delay=arr, dep_delay=dep, origin=origin, dest=dest,
    )
    return (src, i, dt.datetime(2008, 2, 1)) + tuple(fields[n] for n in FLIGHT_FIELDS)


def flights_table(spark: SparkSession, rows=None) -> DataFrame:
    rows = FLIGHTS if rows is None else rows
    data = [flight_row(i + 1, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, DELIVERED)


def airport_table(spark: SparkSession, lines=None) -> DataFrame:
    lines = AIRPORT_LINES if lines is None else lines
    return spark.createDataFrame(list(enumerate(lines, 1)), "line_no bigint, line string")


def plane_table(spark: SparkSession, lines=None) -> DataFrame:
    lines = PLANE_LINES if lines is None else lines
    data = [("reg.csv", i, s) for i, s in enumerate(lines, 1)]
    return spark.createDataFrame(data, "src_file string, line_no bigint, line string")
