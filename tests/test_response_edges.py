"""Bodies and rows that must not reach the raw table; all of them are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from isobar import schemas
from isobar.operators import ingest as ing
from isobar.plans.ingest import accepted_rows


def _body(days: int = 1) -> str:
    arrays = ",".join(f'"{name}":[{",".join(["1"] * days)}]' for name in schemas.VARIABLE_NAMES)
    times = ",".join(f'"2026-09-{10 + i}"' for i in range(days))
    return f'{{"timezone":"UTC","daily":{{"time":[{times}],{arrays}}}}}'


def _responses(spark, cities_and_bodies):
    at = dt.datetime(2026, 9, 10, tzinfo=dt.timezone.utc)
    rows = [(i, "run", city, 1.0, 2.0, None, 90, 7, at, 200, body) for i, (city, body) in enumerate(cities_and_bodies)]
    return spark.createDataFrame(rows, schemas.API_RESPONSES)


def test_only_whole_json_bodies_are_decoded(spark):
    more = [_body() + x for x in (" and more", "}", "]", ', "b": 1', ',{"end":true}')]
    bodies = [_body(), "", "<html></html>", "null", _body(0), *more]
    decoded = ing.decode_responses(_responses(spark, [("A", b) for b in bodies])).collect()
    assert {r.response_id for r in decoded if r.time is not None} == {0, 4}
    assert {r.response_id for r in decoded if r.utc_offset_seconds is not None} == {0, 4}


def test_long_city_names_stay_out_of_the_batch(spark):
    responses = _responses(spark, [("B" * 60, _body()), ("C", _body(2))])
    rows = ing.responses_to_rows(ing.decode_responses(responses), "run", keep_response_id=False)
    conformed = ing.conform_raw(rows, "run", dt.datetime(2026, 9, 11, tzinfo=dt.timezone.utc))
    kept = accepted_rows(conformed)
    assert set(kept.columns) == set(schemas.RAW_COLUMNS)
    assert {r.city for r in kept.collect()} == {"C"}
    assert conformed.where(F.col("reject_reason") == "city_too_long").count() == 1


def test_arrays_without_a_time_list_are_misaligned(spark):
    timeless = _body().replace('"time":["2026-09-10"],', "")
    decoded = ing.decode_responses(_responses(spark, [("A", timeless), ("B", _body())]))
    assert {r.city for r in decoded.where(ing.is_well_formed()).collect()} == {"B"}
    assert ing.payload_shape_violations(decoded).count() == len(schemas.VARIABLE_NAMES)
