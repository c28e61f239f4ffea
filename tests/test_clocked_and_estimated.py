"""Analyses whose output carries the run time or an estimate, checked against exact SQL."""

import datetime as dt

import pytest
from tests.compare import assert_same_bag, duckdb_rows
from zoneflow.plans import queries as Q
from zoneflow.plans import reference_sql as S

FULL_LOADS = {
    "silver_athletes_full": (S.SILVER_ATHLETES, ["PersonName", "Country", "Discipline"]),
    "silver_coaches_full": (S.SILVER_COACHES, ["Name", "Country", "Discipline", "Event"]),
    "silver_entries_gender_full": (S.SILVER_ENTRIES, ["Discipline", "Female", "Male", "Total"]),
    "silver_medals_full": (S.SILVER_MEDALS, ["Team_Country", "Gold", "Silver", "Bronze", "Total"]),
    "silver_teams_full": (
        S.SILVER_TEAMS,
        ["TeamName", "Country", "Discipline", "Event", "Size", "Budget", "Rating", "Active", "Founded", "SeenAt"],
    ),
}


def assert_one_audit_stamp(df):
    stamps = df.select("CreatedDate", "ModifiedDate").distinct().collect()
    assert len(stamps) <= 1
    for s in stamps:
        assert s["CreatedDate"] == s["ModifiedDate"]
        assert s["CreatedDate"].microsecond == 0


@pytest.mark.parametrize("name", sorted(FULL_LOADS))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_full_load_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    sql, cols = FULL_LOADS[name]
    df = getattr(Q, name)(spark, folder)
    assert df.columns == cols + ["CreatedDate", "ModifiedDate"]
    assert_same_bag(df.select(cols), folder, sql)
    assert_one_audit_stamp(df)


def test_teams_with_process_date(spark, odd):
    df = Q.silver_teams_with_process_date(spark, odd)
    assert df.columns[10] == "process_date" and dict(df.dtypes)["process_date"] == "date"
    _, [(d,)] = duckdb_rows(odd, "SELECT arg_max(process_date, batch_id) FROM bronze_files")
    assert {r[0] for r in df.select("process_date").distinct().collect()} == {dt.date.fromisoformat(d)}
    assert_same_bag(df.select(df.columns[:10]), odd, S.SILVER_TEAMS)


NEWEST_FILE_ATHLETES = f"""
WITH f AS (SELECT batch_id, name FROM bronze_files
           WHERE table_name = 'Athletes' AND process_date = (SELECT arg_max(process_date, batch_id) FROM bronze_files)
             AND ends_with(name, '.parquet')
           ORDER BY modificationTime DESC, name DESC LIMIT 1)
SELECT DISTINCT coalesce(PersonName, 'NA') AS PersonName, coalesce(Country, 'NA') AS Country,
       coalesce(Discipline, 'NA') AS Discipline
FROM athletes a JOIN f ON a.batch_id = f.batch_id AND a.source_file = f.name
"""


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_newest_file_rule(spark, request, which):
    folder = request.getfixturevalue(which)
    df = Q.silver_athletes_newest_file(spark, folder)
    assert_same_bag(df.select("PersonName", "Country", "Discipline"), folder, NEWEST_FILE_ATHLETES)


def test_average_entries_by_gender(spark, odd):
    df = Q.average_entries_by_gender(spark, odd)
    assert df.columns == ["Discipline", "Female", "Male", "Total", "CreatedDate", "ModifiedDate", "Avg_Female", "Avg_Male"]
    sql = (
        f"SELECT *, CAST(Female AS DOUBLE) / NULLIF(Total, 0) AS Avg_Female, "
        f"CAST(Male AS DOUBLE) / NULLIF(Total, 0) AS Avg_Male FROM ({S.SILVER_ENTRIES})"
    )
    assert_same_bag(df.drop("CreatedDate", "ModifiedDate"), odd, sql)
    assert_one_audit_stamp(df)


PER_RUN_ATHLETES = """
SELECT DISTINCT a.process_date, coalesce(PersonName, 'NA') AS PersonName, coalesce(Country, 'NA') AS Country,
       coalesce(Discipline, 'NA') AS Discipline
FROM athletes a JOIN (SELECT process_date, max(batch_id) AS batch_id FROM bronze_files
                      WHERE table_name = 'Athletes' AND ends_with(name, '.parquet') GROUP BY 1) n
  ON a.process_date = n.process_date AND a.batch_id = n.batch_id
"""


def test_incremental_appends_every_run(spark, odd):
    df = Q.silver_athletes_incremental(spark, odd)
    assert_same_bag(
        df.select("PersonName", "Country", "Discipline"), odd,
        f"SELECT PersonName, Country, Discipline FROM ({PER_RUN_ATHLETES})",
    )
    _, [(dates,)] = duckdb_rows(odd, f"SELECT count(DISTINCT process_date) FROM ({PER_RUN_ATHLETES})")
    assert df.select("CreatedDate").distinct().count() == dates


def test_idempotent_incremental_keeps_first_stamp(spark, odd):
    df = Q.silver_athletes_idempotent_incremental(spark, odd)
    keys = ["PersonName", "Country", "Discipline"]
    assert_same_bag(df.select(keys), odd, f"SELECT DISTINCT PersonName, Country, Discipline FROM ({PER_RUN_ATHLETES})")
    first = duckdb_rows(
        odd,
        f"SELECT PersonName, Country, Discipline, min(process_date) FROM ({PER_RUN_ATHLETES}) GROUP BY 1, 2, 3",
    )[1]
    stamps = {tuple(r[:3]): r[3] for r in df.select(*keys, "CreatedDate").collect()}
    # Rows first seen on the same date share one stamp; later dates have later stamps.
    date_stamp = {}
    for name, country, disc, d in first:
        date_stamp.setdefault(d, set()).add(stamps[(name, country, disc)])
    assert all(len(v) == 1 for v in date_stamp.values())
    ordered = [next(iter(date_stamp[d])) for d in sorted(date_stamp)]
    assert ordered == sorted(ordered) and len(set(ordered)) == len(ordered)


def test_approx_distinct_within_bound(spark, sf001):
    est = {r[0]: r[1] for r in Q.approx_distinct_athletes_per_country(spark, sf001).collect()}
    _, exact = duckdb_rows(sf001, f"SELECT Country, count(DISTINCT PersonName) FROM ({S.SILVER_ATHLETES}) GROUP BY 1")
    assert set(est) == {c for c, _ in exact}
    for country, n in exact:
        assert abs(est[country] - n) <= max(0.1 * n, 2)


def test_approx_median_within_rank_bound(spark, sf001):
    est = {r[0]: r[1] for r in Q.approx_median_team_budget_per_discipline(spark, sf001).collect()}
    _, rows = duckdb_rows(
        sf001, f"SELECT Discipline, list(Budget ORDER BY Budget) FROM ({S.SILVER_TEAMS}) WHERE Budget IS NOT NULL GROUP BY 1"
    )
    assert set(est) == {d for d, _ in rows}
    for disc, values in rows:
        n = len(values)
        target = -(-n // 2)
        positions = [i + 1 for i, v in enumerate(values) if v == est[disc]]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_participant_counts_sum_to_silver_rows(spark, sf001):
    silver = Q.silver_rows(spark, sf001, "Athletes").count()
    for name in ("participants_per_country", "participants_per_discipline", "participants_per_country_discipline"):
        total = getattr(Q, name)(spark, sf001).agg({"NumberOfParticipants": "sum"}).collect()[0][0]
        assert total == silver, name
