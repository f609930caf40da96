"""Whole jobs: modelling refresh and scheduled refresh with restart."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pyspark.sql.functions as F

from isobar.plans import jobs, load
from isobar.sources import tables


def _clean_tables(spark, sf_dir, folder):
    """A copy of the tables with a sound, deduplicated raw table and a valid location list.

    Only cities with a well-formed and sound response in the newest run are configured, so the
    load job can pass every gate and the models every test.
    """
    os.makedirs(folder)
    for name in ("api_responses", "condition_codes", "daily_versions"):
        os.symlink(tables.table_path(sf_dir, name), tables.table_path(folder, name))
    from isobar.operators import ingest as ing
    from isobar.operators.dedup import latest_per_key

    deduplicated = latest_per_key(tables.read_daily_raw(spark, sf_dir))
    deduplicated = deduplicated.where("NOT coalesce(temp_min_c > temp_max_c, false)")
    pq.write_table(deduplicated.toArrow(), tables.table_path(folder, "daily_raw"))

    responses = tables.read_api_responses(spark, sf_dir)
    run = ing.latest_run_id(responses)
    good = ing.decode_responses(responses.where(F.col("run_id") == run)).where(ing.is_well_formed())
    unsound = ing.responses_to_rows(good).where("temp_min_c > temp_max_c").select("city")
    cities = [r.city for r in good.select("city").distinct().join(unsound, "city", "left_anti").collect()]
    locations = (
        tables.read_locations(spark, sf_dir)
        .where(F.col("city").isin(cities) & (F.char_length("city") <= 50))
        .where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
        .dropDuplicates(["city"])
    )
    pq.write_table(locations.toArrow(), tables.table_path(folder, "locations"))
    return folder


def test_daily_refresh_fails_on_dirty_locations(spark, sf001, tmp_path):
    steps = jobs.daily_refresh(spark, sf001, str(tmp_path / "state"))
    assert steps == [(steps[0][0], "failed:validate_locations", steps[0][2])]


def test_daily_refresh_restart_does_not_repeat(spark, sf001, tmp_path):
    base = _clean_tables(spark, sf001, str(tmp_path / "tables"))
    state = str(tmp_path / "state")
    first = jobs.daily_refresh(spark, base, state)
    assert first[0][1] == "published", first
    assert first[-1][:2] == ("daily_versions", "captured"), first
    second = jobs.daily_refresh(spark, base, state)
    assert [status for _, status, _ in second] == ["already_done", "already_done"]
