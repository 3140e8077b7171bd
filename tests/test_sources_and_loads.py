"""File readers, table writers and the restartable load on small hand-made inputs."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from tarmac.plans import incremental
from tarmac.sources.flights import FLIGHT_FIELDS, flight_lines, read_flight_csv
from tarmac.sources.lookups import read_airport_file, read_plane_file
from tarmac.sources.tables import overwrite_table
from tests.flights_fixture import AIRPORT_LINES, PLANE_LINES, flight_row, flights_table


def write_text(lines, name="part.txt"):
    folder = Path(tempfile.mkdtemp(prefix="run-"))
    (folder / name).write_text("\n".join(lines) + "\n")
    return str(folder)


def test_flight_csv_keeps_positions_spaces_and_empties(spark):
    # Invented flight lines: a full record, spaced delay, quoted empty tail, truncated line.
    full = ["2008", "1", "3", "4", "", "900", "", "", "ZZ", "1", "N1", "", "", "", " 5", "NA",
            "AAA", "BBB"] + [""] * 11
    quoted_empty = list(full)
    quoted_empty[10] = '""'
    truncated = full[:12]
    folder = write_text([",".join(full), ",".join(quoted_empty), ",".join(truncated)], "f.csv")
    rows = read_flight_csv(spark, folder).orderBy(F.col("tail_num").asc_nulls_last()).collect()
    assert len(rows) == 3
    assert sorted(r.tail_num for r in rows) == ["", "N1", "N1"]
    first = [r for r in rows if r.tail_num == "N1"][0]
    assert first.arr_delay == " 5" and first.dep_delay == "NA" and first.origin == "AAA"
    assert first.taxi_in is None  # unquoted empty field
    short = [r for r in rows if r.origin is None]
    assert len(short) == 1 and short[0].tail_num == "N1" and short[0].arr_delay is None
    assert [r for r in rows if r.tail_num == ""][0].dest == "BBB"
    assert len(read_flight_csv(spark, folder).columns) == 3 + len(FLIGHT_FIELDS)


def test_airport_and_plane_files(spark):
    airports = {r.iata: r.airport for r in read_airport_file(spark, write_text(AIRPORT_LINES + [""])).collect()}
    assert airports["CCC"] == "Charlie, Regional" and airports["iata"] == "airport"
    planes = {r.tail_num: r.build_year for r in read_plane_file(spark, write_text(PLANE_LINES)).collect()}
    assert planes == {"N1": 2000, "N2": 1990, "N3": 2005, "N4": None, "N5": None, "N6": 0, "N7": None}


def test_overwrite_replaces_schema_and_rows(spark):
    old = spark.createDataFrame([("x", 1.5)], "a string, b double")
    overwrite_table(old, "employee", "staff_test")
    staged = spark.createDataFrame(
        [(1, "James", 30, "M"), (1, " Ann", None, "f"), (3, None, 999, None)],
        "id bigint, name string, age int, gender string",
    )
    once = sorted(overwrite_table(staged, "employee", "staff_test").collect())
    twice = overwrite_table(staged, "employee", "staff_test")
    assert twice.columns == ["id", "name", "age", "gender"]
    assert sorted(twice.collect()) == once and len(once) == 3


def delivered(spark):
    rows = []
    for f, n in (("a.csv", 3), ("b.csv", 2), ("c.csv", 4)):
        rows += [flight_row(i, "N1", str(i), "0", "AAA", "BBB", src=f) for i in range(1, n + 1)]
    rows.append(flight_row(2, "N1", "2", "0", "AAA", "BBB", src="a.csv"))  # a reloaded line
    rows.append(flight_row(5, "N1", "junk", "0", "AAA", "BBB", src="c.csv"))
    return flight_lines(spark.createDataFrame(rows, flights_table(spark).schema))


def test_incremental_load_resumes_without_loss_or_duplicates(spark):
    lines = delivered(spark)
    base = tempfile.mkdtemp(prefix="run-")
    paths = incremental.LoadPaths(f"{base}/t", f"{base}/r", f"{base}/l")
    assert incremental.load_pending(lines, paths, files_per_batch=1, max_batches=1) == 1
    # A crash after writing file b but before recording it in the ledger:
    incremental.write_rows(lines.where(F.col("src_file") == "b.csv"), paths)
    assert incremental.load_pending(lines, paths, files_per_batch=1) == 2
    assert incremental.load_pending(lines, paths, files_per_batch=1) == 0
    got = sorted((r.src_file, r.line_no) for r in incremental.read_loaded(spark, paths).collect())
    assert got == [("a.csv", 1), ("a.csv", 2), ("a.csv", 3), ("b.csv", 1), ("b.csv", 2),
                   ("c.csv", 1), ("c.csv", 2), ("c.csv", 3), ("c.csv", 4)]
    rejects = incremental.read_rejects(spark, paths).collect()
    assert [tuple(r) for r in rejects] == [("c.csv", 5, "bad_arr_delay")]


def test_file_delivered_again_with_more_lines_gives_its_new_lines(spark):
    lines = delivered(spark)
    base = tempfile.mkdtemp(prefix="run-")
    paths = incremental.LoadPaths(f"{base}/t", f"{base}/r", f"{base}/l")
    assert incremental.load_pending(lines.where("src_file != 'c.csv' OR line_no IN (2, 5)"), paths) == 3
    assert incremental.load_pending(lines, paths) == 1
    assert incremental.load_pending(lines, paths) == 0
    got = sorted((r.src_file, r.line_no) for r in incremental.read_loaded(spark, paths).collect())
    assert got == [(f, i) for f, n in (("a.csv", 3), ("b.csv", 2), ("c.csv", 4)) for i in range(1, n + 1)]
    assert incremental.read_rejects(spark, paths).count() == 1


def test_lines_are_dealt_to_batches_without_moving(spark):
    dealt = incremental.numbered_by_batch(delivered(spark), [["a.csv", "b.csv"], ["c.csv"]])
    assert {tuple(r) for r in dealt.select("src_file", "batch").distinct().collect()} == {("a.csv", 0), ("b.csv", 0), ("c.csv", 1)}
    assert "hashpartitioning" not in dealt._jdf.queryExecution().toString()


def test_line_delivered_twice_keeps_the_copy_received_first(spark):
    again = delivered(spark).where("src_file = 'b.csv'").withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 1 DAY"))
    lines = again.unionByName(delivered(spark).where("src_file = 'b.csv'")).coalesce(1)
    base = tempfile.mkdtemp(prefix="run-")
    paths = incremental.LoadPaths(f"{base}/t", f"{base}/r", f"{base}/l")
    assert incremental.load_pending(lines, paths) == 1
    columns = ["src_file", "line_no", "received_at"]
    got = incremental.read_loaded(spark, paths).select(*columns).collect()
    assert sorted(got) == sorted(delivered(spark).where("src_file = 'b.csv'").select(*columns).collect())


def test_flight_load_replaces_and_partitions(spark, data_root):
    from tarmac.plans import delay_reports, loads

    data_dir = str(data_root / "sf0.001")
    first = loads.flight_records_ingest(spark, data_dir).count()
    again = loads.flight_records_ingest(spark, data_dir)
    assert again.count() == first
    parts = {c.name for c in spark.catalog.listColumns("flight_data.flights") if c.isPartition}
    assert parts == {"year", "month"}
    rejects = spark.table("flight_data.flight_rejects")
    assert {r.reason for r in rejects.select("reason").distinct().collect()} <= {
        "header", "bad_arr_delay", "bad_dep_delay",
    }
    report = delay_reports.airport_delay_report(spark, data_dir)
    assert spark.catalog.tableExists("flight_data.airport_delay_report")
    assert report.count() == spark.table("flight_data.airport_delay_report").count()
