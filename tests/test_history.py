"""Lineage of silver rows and differences between table versions, on small made-up rows."""

from zoneflow.datasets import GAMES
from zoneflow.operators.history import row_changes, row_lineage


def test_every_cleaned_row_names_the_files_that_carried_it(spark):
    schema = "Team_Country string, Gold string, Silver int, Bronze int, Total int, process_date string, batch_id long, source_file string"
    rows = [("Norland", " 7", 1, None, 8, "d", 5, f) for f in ("a", "a", "b")]
    rows += [("Norland", "7", 1, -1, 8, "d", 5, "b"), (None, "n/a", 1, 1, 2, "d", 5, "a")]
    found = row_lineage(spark.createDataFrame(rows, schema), GAMES.table("Medals"))
    assert {tuple(r) for r in found.collect()} == {
        ("Norland", 7, 1, -1, 8, 5, "a", 2),
        ("Norland", 7, 1, -1, 8, 5, "b", 2),
        ("NA", -1, 1, 1, 2, 5, "a", 1),
    }


def test_changes_compare_nulls_and_numbers_by_value(spark):
    schema = "name string, rating double"
    before = spark.createDataFrame([(None, float("nan")), ("zero", -0.0), ("old", 1.0)], schema)
    after = spark.createDataFrame([(None, float("nan")), ("zero", 0.0), ("new", None)], schema)
    assert {tuple(r) for r in row_changes(before, after).collect()} == {("old", 1.0, "removed"), ("new", None, "added")}
    assert row_changes(after, after.limit(0)).count() == 3
