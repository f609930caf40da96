"""Readers: the JSON location list, the CSV code seed and an absent raw table."""

from __future__ import annotations

import json

from isobar.operators.ingest import build_requests, location_violations
from isobar.sources import tables


def test_location_json_list(spark, tmp_path):
    path = tmp_path / "locations.json"
    # A made-up location list for the test; one entry has a coordinate that is not a number.
    path.write_text(json.dumps([
        {"city": "Alpha", "latitude": 10.5, "longitude": 20.25},
        {"city": "Beta", "latitude": -33.9, "longitude": 151.2, "timezone": "Australia/Sydney"},
        {"city": "Gamma", "latitude": "north", "longitude": 5},
    ]))
    locations = tables.read_locations_json(spark, str(path))
    rows = {r.city: r for r in locations.collect()}
    assert rows["Alpha"].timezone is None and rows["Gamma"].latitude is None
    zones = {r.city: r.timezone for r in build_requests(locations).collect()}
    assert zones == {"Alpha": "auto", "Beta": "Australia/Sydney", "Gamma": "auto"}
    assert [(r.city, r.rule) for r in location_violations(locations).collect()] == [("Gamma", "bad_coordinates")]


def test_code_seed_csv(spark, tmp_path):
    path = tmp_path / "codes.csv"
    path.write_text("weather_code,description,category\n0,Clear sky,Clear\n61,Slight rain,Rain\n")
    codes = tables.read_condition_codes_csv(spark, str(path)).collect()
    assert [(r.weather_code, r.description, r.category) for r in codes] == [(0, "Clear sky", "Clear"),
                                                                              (61, "Slight rain", "Rain")]
    assert isinstance(codes[0].weather_code, int)


def test_absent_raw_table_starts_empty(spark, tmp_path):
    df = tables.read_daily_raw_or_empty(spark, str(tmp_path))
    assert df.count() == 0 and [f.name for f in df.schema.fields][-1] == "loaded_at"
