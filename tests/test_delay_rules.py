"""The delay rules on a ten-flight example worked out by hand."""

from __future__ import annotations

from tarmac.operators import delays, quality
from tarmac.sources.flights import flight_lines
from tarmac.sources.lookups import airport_names, parse_airports, parse_planes, plane_ages
from tests.flights_fixture import airport_table, flights_table, plane_table


def as_dict(df):
    return {r[0]: r[1] for r in df.collect()}


def test_row_count_and_late_sums(spark):
    f = flight_lines(flights_table(spark))
    assert f.count() == 10
    assert as_dict(delays.late_total_by(f, "origin")) == {"AAA": 17, "CCC": 40, "ZZZ": 9}
    assert as_dict(delays.late_total_by(f, "dest", delays.departure_delay())) == {
        "AAA": 30, "BBB": 6, "CCC": 12,
    }
    assert as_dict(delays.late_total_by(f, "dest")) == {"AAA": 36, "BBB": 30}


def test_means_keep_or_drop_never_late_keys(spark):
    f = flight_lines(flights_table(spark))
    assert as_dict(delays.known_count_by(f, "origin")) == {"AAA": 3, "BBB": 2, "CCC": 3, "ZZZ": 1}
    # The denominator is every known delay; BBB was never late and drops out.
    assert as_dict(delays.late_mean_by(f, "origin")) == {"AAA": 5, "CCC": 13, "ZZZ": 9}
    assert as_dict(delays.clamped_total_by(f, "tail_num")) == {
        "N1": 10, "N2": 37, "N3": 0, "N4": 9, "N5": 4, None: 6,
    }
    # Never-late aircraft stay with 0; the NULL tail is a group of its own.
    assert as_dict(delays.clamped_mean_by(f, "tail_num")) == {
        "N1": 5, "N2": 18, "N3": 0, "N4": 9, "N5": 4, None: 6,
    }


def test_airport_names_unquote_and_keep_commas(spark):
    names = as_dict(airport_names(airport_table(spark)))
    assert names["CCC"] == "Charlie, Regional"
    typed = parse_airports(airport_table(spark)).collect()
    assert [r.iata for r in typed] == ["AAA", "BBB", "CCC"]
    assert typed[2].lat == 12.5 and typed[2].lon == -22.5


def test_plane_ages_and_registry(spark):
    ages = sorted(plane_ages(plane_table(spark)).collect())
    assert [tuple(r) for r in ages] == [("N1", 8), ("N2", 18), ("N3", 3), ("N6", 2008)]
    planes = {r.tail_num: r for r in parse_planes(plane_table(spark)).collect()}
    assert planes["N5"].owner_type is None and planes["N5"].build_year is None
    assert planes["N7"].owner_type == "" and planes["N7"].build_year is None
    assert planes["N4"].build_year is None


def test_results_do_not_depend_on_partitioning(spark):
    f = flight_lines(flights_table(spark))
    base = sorted(delays.late_mean_by(f, "origin").collect())
    again = sorted(delays.late_mean_by(f.repartition(7), "origin").collect())
    assert base == again


def test_reject_reasons_and_repeats(spark):
    rows = [
        ("TailNum", "ArrDelay", "DepDelay", "Origin", "Dest"),
        ("N1", "12.5", "1", "AAA", "BBB"),
        ("N1", "5", "N/A", "AAA", "BBB"),
        ("N1", " NA", "", "AAA", "BBB"),
        ("N2", "3", "3", "AAA", "BBB"),
        ("N2", "3", "3", "AAA", "BBB"),
    ]
    df = flights_table(spark, rows)
    from pyspark.sql import functions as F

    df = df.withColumn("year", F.when(F.col("line_no") == 1, F.lit("Year")).otherwise(F.col("year")))
    f = flight_lines(df)
    got = {(r.reason, r.n_rows) for r in quality.reject_counts(f).collect()}
    assert got == {("header", 1), ("bad_arr_delay", 1), ("bad_dep_delay", 1)}
    reps = quality.repeated_records(f).collect()
    assert [(r.tail_num, r.n_copies, r.n_lines) for r in reps] == [("N2", 2, 2)]
    firsts = quality.first_delivered_copies(f).where("tail_num = 'N2'").collect()
    assert [r.line_no for r in firsts] == [5]


def test_registry_conflicts_need_two_distinct_years(spark):
    # Invented registry lines: N1 has two years, N2 repeats one year, N3 has one year and a None.
    lines = [
        "tailnum,type,manufacturer,issue_date,model,status,aircraft_type,engine_type,year",
        "N1,t,m,d,x,s,a,e,1990",
        "N1,t,m,d,x,s,a,e,1994",
        '"N1",t,"m, inc",d,x,s,a,e,1990',
        "N2,t,m,d,x,s,a,e,2000",
        "N2,t,m,d,x,s,a,e,2000",
        "N3,t,m,d,x,s,a,e,2001",
        "N3,t,m,d,x,s,a,e,None",
        "N1",
    ]
    got = [tuple(r) for r in quality.registry_conflicts(plane_table(spark, lines)).collect()]
    assert got == [("N1", 4, [1990, 1994])]


def test_short_registry_lines_and_named_report(spark):
    from tarmac.operators import records

    kept = records.drop_short_records(plane_table(spark), ["src_file", "line_no"])
    assert sorted(r.line_no for r in kept.collect()) == [1, 2, 3, 4, 6]  # N5 and N7 drop
    f = flight_lines(flights_table(spark))
    means = delays.late_mean_by(f, "origin")
    names = airport_names(airport_table(spark))
    report = means.join(names, means["origin"] == names["iata"]).select("airport", "avg_delay")
    assert sorted(tuple(r) for r in report.collect()) == [("Alpha Field", 5), ("Charlie, Regional", 13)]


def test_hot_record_dedupe_keeps_the_first_arrival(spark):
    import datetime as dt

    from tests.flights_fixture import DELIVERED, flight_row

    rows = []
    for i in range(900):  # one record delivered 900 times: three files, 300 lines each
        r = list(flight_row(1 + i % 300, "N1", "5", "0", "AAA", "BBB", src=f"f{i // 300}.csv"))
        r[2] = dt.datetime(2008, 3, 1) + dt.timedelta(hours=i // 300)
        rows.append(tuple(r))
    rows.append(flight_row(7, "N2", "1", "0", "AAA", "BBB", src="f9.csv"))
    f = flight_lines(spark.createDataFrame(rows, DELIVERED).repartition(8))
    firsts = {r.tail_num: (r.src_file, r.line_no) for r in quality.first_delivered_copies(f).collect()}
    assert firsts == {"N1": ("f0.csv", 1), "N2": ("f9.csv", 7)}
    reps = [(r.tail_num, r.n_copies, r.n_lines) for r in quality.repeated_records(f).collect()]
    assert reps == [("N1", 900, 900)]


def test_fields_are_taken_by_position_not_by_name(spark):
    df = flights_table(spark)
    renamed = df.toDF(*[f"c{i}" for i in range(len(df.columns))])  # a feed with other column names
    got = sorted(delays.late_mean_by(flight_lines(renamed), "origin").collect())
    assert got == sorted(delays.late_mean_by(flight_lines(df), "origin").collect())
    import pytest

    with pytest.raises(ValueError):
        flight_lines(df.select("src_file", "line_no"))
