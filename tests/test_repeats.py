"""Repeated flight records are told apart without moving all their fields."""

from __future__ import annotations

import re

from tarmac.operators import movements, quality, turnarounds
from tarmac.plans import network
from tarmac.sources.flights import FLIGHT_FIELDS, flight_lines, record_key
from tests.flights_fixture import DELIVERED, flight_row, flights_table


def widest_exchange(df, capsys) -> int:
    capsys.readouterr()
    df.explain("formatted")
    return max(int(n) for n in re.findall(r"\) Exchange\nInput \[(\d+)\]", capsys.readouterr().out))


def test_records_with_a_value_in_another_field_or_empty_instead_of_null_differ(spark):
    rows = [list(flight_row(1, "N1", "5", "0", "AAA", "BBB")) for _ in range(5)]
    taxi_in, taxi_out = (3 + FLIGHT_FIELDS.index(c) for c in ("taxi_in", "taxi_out"))
    rows[1][taxi_in] = "7"
    rows[2][taxi_out] = "7"
    rows[3][taxi_in] = ""
    flights = flight_lines(spark.createDataFrame([tuple(r) for r in rows], DELIVERED))
    assert flights.select(*record_key()).distinct().count() == 4
    firsts = quality.first_delivered_copies(flights).select("taxi_in", "taxi_out").collect()
    assert sorted(map(tuple, firsts), key=str) == sorted([(None, None), ("7", None), (None, "7"), ("", None)], key=str)
    assert [r.n_copies for r in quality.repeated_records(flights).collect()] == [2]


def test_scheduled_flights_move_few_columns(spark, capsys):
    assert widest_exchange(movements.scheduled_flights(flight_lines(flights_table(spark))), capsys) <= 8


def test_repeated_records_move_few_columns(spark, capsys):
    assert widest_exchange(quality.repeated_records(flight_lines(flights_table(spark))), capsys) <= 14


def test_first_copies_move_fields_as_one_text(spark, capsys):
    assert widest_exchange(quality.first_delivered_copies(flight_lines(flights_table(spark))), capsys) <= 4


def test_turnarounds_move_few_columns(spark, capsys, monkeypatch, data_root):
    widths, staged = [], turnarounds.staged
    monkeypatch.setattr(turnarounds, "staged", lambda df, name: widths.append(widest_exchange(df, capsys)) or staged(df, name))
    network.aircraft_delay_carryover(spark, str(data_root / "sf0.001"))
    assert max(widths) <= 8


def test_turnarounds_move_the_flights_once(spark, capsys, monkeypatch, data_root):
    moves, staged = [], turnarounds.staged

    def counted(df, name):
        capsys.readouterr()
        df.explain("formatted")
        moves.append(len(re.findall(r"\) Exchange\n", capsys.readouterr().out)))
        return staged(df, name)

    monkeypatch.setattr(turnarounds, "staged", counted)
    network.aircraft_delay_carryover(spark, str(data_root / "sf0.001"))
    assert moves == [1]


def test_connections_read_the_flights_once(spark, data_root):
    files = network.missed_connections(spark, str(data_root / "sf0.001")).inputFiles()
    assert files and not any("ontime_rows" in f for f in files)
