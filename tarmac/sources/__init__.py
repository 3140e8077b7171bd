"""Readers for delivered flight data and lookup files, and table writers."""

from tarmac.sources.flights import (
    ARRIVAL_ORDER,
    DELIVERY_COLUMNS,
    FLIGHT_FIELDS,
    flight_date,
    flight_lines,
    read_flight_csv,
    reject_reason,
    typed_flight_columns,
    typed_flights,
)
from tarmac.sources.lookups import (
    AIRPORT_FIELDS,
    PLANE_FIELDS,
    airport_names,
    listed_airport_codes,
    parse_airports,
    parse_planes,
    plane_ages,
)
from tarmac.sources.tables import output_database, overwrite_table, read_table, scratch_path
from tarmac.sources.text import read_text_lines, tag_lines

__all__ = [
    "AIRPORT_FIELDS",
    "ARRIVAL_ORDER",
    "DELIVERY_COLUMNS",
    "FLIGHT_FIELDS",
    "PLANE_FIELDS",
    "airport_names",
    "flight_date",
    "flight_lines",
    "listed_airport_codes",
    "output_database",
    "overwrite_table",
    "parse_airports",
    "parse_planes",
    "plane_ages",
    "read_flight_csv",
    "read_table",
    "read_text_lines",
    "reject_reason",
    "scratch_path",
    "tag_lines",
    "typed_flight_columns",
    "typed_flights",
]
