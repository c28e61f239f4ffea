"""Row accounts between the zones, on a small made-up lake that is damaged zone by zone."""

import pytest

from zoneflow.datasets import GAMES
from zoneflow.operators.quality import values_lost_to_casts
from zoneflow.plans import jobs as J
from zoneflow.plans import reports as R
from zoneflow.plans.accounts import ZoneAccountError, verify_zones
from zoneflow.session import fresh_lake_root, fresh_name
from zoneflow.sources.files import LANDING_CSV
from zoneflow.spec import DatasetSpec, LakePaths


def test_every_row_is_accounted_for_or_named(spark):
    coaches = GAMES.table("Coaches")
    ds = DatasetSpec(fresh_name("accounts"), (coaches,), (GAMES.report("coaches_per_country"),))
    lake = LakePaths(fresh_lake_root(spark), ds.name)
    first = [(n, "Norland", None, None, None, None) for n in ("Ada", "Bo", "Cy")]
    second = [*first, first[0], (None, "Norland", None, None, None, None), ("NA", "Norland", "NA", None, None, None)]
    for batch_id, rows in ((1, first), (2, second)):
        landing = f"{lake.root}/exports/{batch_id}"
        spark.createDataFrame(rows, coaches.schema).coalesce(1).write.options(**LANDING_CSV).csv(landing)
        J.landing_to_bronze(spark, ds, lake, "2026-07-16", batch_id, {"Coaches": landing}).collect()
    J.bronze_to_silver(spark, ds, lake, J.lake_bronze(spark, ds, lake), "FL").collect()
    J.silver_to_gold(spark, ds, lake).collect()
    assert [tuple(r) for r in verify_zones(spark, ds, lake).collect()] == [("Coaches", 9, 3, 2, 4, 4)]

    J.silver_to_gold(spark, ds, lake).collect()
    with pytest.raises(ZoneAccountError, match="Coaches: gold coaches_per_country holds 8 rows"):
        verify_zones(spark, ds, lake)
    stray = spark.read.parquet(lake.silver("Coaches")).limit(1).checkpoint()
    stray.write.mode("append").parquet(lake.silver("Coaches"))
    with pytest.raises(ZoneAccountError, match="Coaches: silver holds 5 rows of 2026-07-16, 4 expected"):
        verify_zones(spark, ds, lake)
    spark.createDataFrame(first[:2], coaches.schema).write.mode("overwrite").parquet(lake.bronze_batch("Coaches", "2026-07-16", 1))
    with pytest.raises(ZoneAccountError, match="Coaches: bronze batch 1 holds 2 rows"):
        verify_zones(spark, ds, lake)


def test_lost_values_keep_their_stored_spelling(spark):
    rows = [(" 7 ", 1), ("n/a", 1), ("N/A", 1), ("n/a", 1), ("", 2), (None, 2), ("1.5", 2)]
    found = values_lost_to_casts(spark.createDataFrame(rows, "Gold string, batch_id long"), GAMES.table("Medals"))
    assert {tuple(r) for r in found.collect()} == {
        ("Medals", 1, "Gold", "n/a", 2), ("Medals", 1, "Gold", "N/A", 1), ("Medals", 2, "Gold", "", 1), ("Medals", 2, "Gold", "1.5", 1),
    }


def test_spellings_of_a_country_share_one_line(spark):
    athletes = spark.createDataFrame([("Ada", "Norland"), ("ADA ", " norland"), ("Bo", "NORLAND")], "PersonName string, Country string")
    coaches = spark.createDataFrame([("Cy", "Sudland")], "Name string, Country string")
    teams = spark.createDataFrame([("", "Norland")], "TeamName string, Country string")
    medals = spark.createDataFrame([("norland", 3), ("Norland", 5), ("Ostland", -1)], "Team_Country string, Total int")
    found = R.delegation_overview(athletes, coaches, teams, medals).collect()
    assert [tuple(r) for r in found] == [("norland", 2, 0, 1, 5), ("ostland", 0, 0, 0, -1), ("sudland", 0, 1, 0, None)]
