"""Reference SQL (DuckDB dialect) for the analyses in :mod:`zoneflow.plans.queries`.

Each constant states, over the exported snapshot tables registered as views
under their file stems, what the query of the same name returns.  They are
independent statements of the result used to check the Spark plans; analyses
whose output holds the run clock (audit columns) or an estimate have none.
"""

from __future__ import annotations

# The run date: the date of the greatest batch id in the listing.
_RUN_DATE = "(SELECT arg_max(process_date, batch_id) FROM bronze_files)"


def _newest_batch(table: str) -> str:
    return (
        "(SELECT max(batch_id) FROM bronze_files WHERE table_name = '" + table + "' "
        "AND process_date = " + _RUN_DATE + " AND ends_with(name, '.parquet'))"
    )


def _batch_rows(view: str, table: str) -> str:
    return f"SELECT * FROM {view} WHERE process_date = {_RUN_DATE} AND batch_id = {_newest_batch(table)}"


_GOLD_INT = "TRY_CAST(regexp_replace(Gold, '^\\s+|\\s+$', '', 'g') AS INTEGER)"
_GOLD_IS_INT = f"(regexp_full_match(regexp_replace(Gold, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+') AND {_GOLD_INT} IS NOT NULL)"
_GOLD_STRICT = f"CASE WHEN {_GOLD_IS_INT} THEN {_GOLD_INT} END"

_CLEAN_ATHLETES = (
    "SELECT DISTINCT coalesce(PersonName, 'NA') AS PersonName, coalesce(Country, 'NA') AS Country, "
    "coalesce(Discipline, 'NA') AS Discipline FROM ({rows})"
)
_CLEAN_COACHES = (
    "SELECT DISTINCT coalesce(Name, 'NA') AS Name, coalesce(Country, 'NA') AS Country, "
    "coalesce(Discipline, 'NA') AS Discipline, coalesce(Event, 'NA') AS Event FROM ({rows})"
)
_CLEAN_ENTRIES = (
    "SELECT DISTINCT coalesce(Discipline, 'NA') AS Discipline, coalesce(Female, -1) AS Female, "
    "coalesce(Male, -1) AS Male, coalesce(Total, -1) AS Total FROM ({rows})"
)
_CLEAN_MEDALS = (
    "SELECT DISTINCT coalesce(Team_Country, 'NA') AS Team_Country, coalesce(" + _GOLD_STRICT + ", -1) AS Gold, "
    "coalesce(Silver, -1) AS Silver, coalesce(Bronze, -1) AS Bronze, coalesce(Total, -1) AS Total FROM ({rows})"
)
_CLEAN_TEAMS = (
    "SELECT DISTINCT coalesce(TeamName, 'NA') AS TeamName, coalesce(Country, 'NA') AS Country, "
    "coalesce(Discipline, 'NA') AS Discipline, coalesce(Event, 'NA') AS Event, coalesce(Size, -1) AS Size, "
    "Budget, Rating, Active, coalesce(Founded, DATE '1900-01-01') AS Founded, "
    "coalesce(SeenAt, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS SeenAt FROM ({rows})"
)

SILVER_ATHLETES = _CLEAN_ATHLETES.format(rows=_batch_rows("athletes", "Athletes"))
SILVER_COACHES = _CLEAN_COACHES.format(rows=_batch_rows("coaches", "Coaches"))
SILVER_ENTRIES = _CLEAN_ENTRIES.format(rows=_batch_rows("entries_gender", "EntriesGender"))
SILVER_MEDALS = _CLEAN_MEDALS.format(rows=_batch_rows("medals", "Medals"))
SILVER_TEAMS = _CLEAN_TEAMS.format(rows=_batch_rows("teams", "Teams"))

# Landing columns of each exported table, in file order.
LANDING_COLUMNS = {
    "Athletes": ("athletes", ["PersonName", "Country", "Discipline", "createdDate", "lastModifiedDate"]),
    "Coaches": ("coaches", ["Name", "Country", "Discipline", "Event", "createdDate", "lastModifiedDate"]),
    "EntriesGender": ("entries_gender", ["Discipline", "Female", "Male", "Total"]),
    "Medals": ("medals", ["Team_Country", "Gold", "Silver", "Bronze", "Total"]),
    "Teams": (
        "teams",
        ["TeamName", "Country", "Discipline", "Event", "Size", "Budget", "Rating", "Active", "Founded", "SeenAt",
         "createdDate", "lastModifiedDate"],
    ),
}
_CLEANERS = {
    "Athletes": _CLEAN_ATHLETES, "Coaches": _CLEAN_COACHES, "EntriesGender": _CLEAN_ENTRIES,
    "Medals": _CLEAN_MEDALS, "Teams": _CLEAN_TEAMS,
}

BRONZE_FILE_MANIFEST = """
SELECT table_name, process_date, batch_id, path, name, size, make_timestamp(modificationTime * 1000) AS UpdatedTime
FROM bronze_files WHERE ends_with(name, '.parquet')
"""

LATEST_BATCH_PER_DATE = """
WITH f AS (SELECT * FROM bronze_files WHERE ends_with(name, '.parquet')),
     m AS (SELECT table_name, process_date, max(batch_id) AS b FROM f GROUP BY 1, 2)
SELECT m.table_name, m.process_date, m.b AS batch_id, count(*) AS files, CAST(sum(f.size) AS BIGINT) AS bytes
FROM m JOIN f ON f.table_name = m.table_name AND f.process_date = m.process_date AND f.batch_id = m.b
GROUP BY 1, 2, 3
"""

LATEST_FILE_PER_DATE = """
SELECT table_name, process_date, batch_id, name, make_timestamp(modificationTime * 1000) AS UpdatedTime
FROM (SELECT *, row_number() OVER (PARTITION BY table_name, process_date
                                   ORDER BY modificationTime DESC, name DESC) AS r
      FROM bronze_files WHERE ends_with(name, '.parquet'))
WHERE r = 1
"""

LATE_ARRIVALS = """
SELECT batch_id, process_date, arrival_date, CAST(arrival_date - CAST(process_date AS DATE) AS INTEGER) AS days_late
FROM (SELECT DISTINCT batch_id, process_date,
             CAST(DATE '1970-01-01' + CAST(floor(batch_id / 86400000) AS INTEGER) AS DATE) AS arrival_date
      FROM bronze_files)
WHERE arrival_date > CAST(process_date AS DATE)
"""

_NEWEST_PER_DATE_ATHLETES = """
(SELECT process_date, max(batch_id) AS batch_id FROM bronze_files
 WHERE table_name = 'Athletes' AND ends_with(name, '.parquet') GROUP BY 1)
"""

NEWEST_BATCH_ATHLETES_RAW = f"""
SELECT a.PersonName, a.Country, a.Discipline, a.createdDate, a.lastModifiedDate, a.process_date, a.batch_id
FROM athletes a JOIN {_NEWEST_PER_DATE_ATHLETES} n ON a.process_date = n.process_date AND a.batch_id = n.batch_id
"""

BATCH_QUALITY_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, batch_id, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) - count(\"{c}\") AS nulls FROM {view} GROUP BY batch_id"
    for t, (view, cols) in LANDING_COLUMNS.items()
    for c in cols
)

SCHEMA_DRIFT_BY_BATCH = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, batch_id, '{c}' AS column_name FROM {view} "
    f"GROUP BY batch_id HAVING count(\"{c}\") = 0"
    for t, (view, cols) in LANDING_COLUMNS.items()
    for c in cols
)


def _duplicates(table: str) -> str:
    view, cols = LANDING_COLUMNS[table]
    listed = ", ".join(f'"{c}"' for c in cols)
    cleaned = _CLEANERS[table].replace("SELECT DISTINCT ", "SELECT DISTINCT batch_id, ").format(rows=f"SELECT * FROM {view}")
    return f"""
SELECT '{table}' AS table_name, r.batch_id, r.rows, r.rows - s.n AS exact_duplicates, r.rows - c.n AS cleaned_duplicates
FROM (SELECT batch_id, count(*) AS rows FROM {view} GROUP BY 1) r
JOIN (SELECT batch_id, count(*) AS n FROM (SELECT DISTINCT batch_id, {listed} FROM {view}) GROUP BY 1) s USING (batch_id)
JOIN (SELECT batch_id, count(*) AS n FROM ({cleaned}) GROUP BY 1) c USING (batch_id)
"""


BATCH_DUPLICATE_COUNTS = "\nUNION ALL\n".join(_duplicates(t) for t in LANDING_COLUMNS)

MEDALS_GOLD_NOT_INTEGER = f"""
SELECT Team_Country, Gold, batch_id, source_file FROM medals
WHERE Gold IS NOT NULL AND NOT coalesce({_GOLD_IS_INT}, false)
"""

ENTRIES_GENDER_INCONSISTENT = """
SELECT Discipline, Female, Male, Total, batch_id FROM entries_gender
WHERE Female IS NOT NULL AND Male IS NOT NULL AND Total IS NOT NULL AND Female + Male <> Total
"""

MEDAL_TOTAL_INCONSISTENT = f"""
SELECT Team_Country, Gold, Silver, Bronze, Total, batch_id
FROM (SELECT Team_Country, {_GOLD_STRICT} AS Gold, Silver, Bronze, Total, batch_id FROM medals)
WHERE Gold IS NOT NULL AND Silver IS NOT NULL AND Bronze IS NOT NULL AND Total IS NOT NULL
  AND Gold + Silver + Bronze <> Total
"""

ATHLETE_NAME_VARIANTS = """
SELECT NormalizedName, count(DISTINCT PersonName) AS Spellings, count(*) AS Rows
FROM (SELECT PersonName,
             trim(regexp_replace(lower(nfc_normalize(PersonName)), '\\s+', ' ', 'g'))
               AS NormalizedName
      FROM athletes WHERE PersonName IS NOT NULL)
WHERE NormalizedName <> ''
GROUP BY 1 HAVING count(DISTINCT PersonName) >= 2
"""

MEDALS_CURRENT_BY_COUNTRY = f"""
SELECT Team_Country, Gold, Silver, Bronze, Total, batch_id
FROM (SELECT *, row_number() OVER (PARTITION BY Team_Country
                                   ORDER BY batch_id DESC, Total DESC, Gold DESC, Silver DESC, Bronze DESC) AS r
      FROM (SELECT coalesce(Team_Country, 'NA') AS Team_Country, coalesce({_GOLD_STRICT}, -1) AS Gold,
                   coalesce(Silver, -1) AS Silver, coalesce(Bronze, -1) AS Bronze, coalesce(Total, -1) AS Total,
                   batch_id FROM medals))
WHERE r = 1
"""

PARTICIPANTS_PER_COUNTRY_BY_DATE = f"""
SELECT process_date, Country, count(*) AS NumberOfParticipants
FROM (SELECT DISTINCT a.process_date, coalesce(PersonName, 'NA') AS PersonName, coalesce(Country, 'NA') AS Country,
             coalesce(Discipline, 'NA') AS Discipline
      FROM athletes a JOIN {_NEWEST_PER_DATE_ATHLETES} n ON a.process_date = n.process_date AND a.batch_id = n.batch_id)
GROUP BY 1, 2
"""

TOP_TEN_COUNTRIES_GOLD = f"SELECT Team_Country, Gold FROM ({SILVER_MEDALS}) ORDER BY Gold DESC, Team_Country LIMIT 10"
TOP_COUNTRIES_GOLD = f"SELECT Team_Country, Gold FROM ({SILVER_MEDALS})"
DISCIPLINE_COUNT = f"SELECT count(DISTINCT Discipline) AS NumberOfDisciplines FROM ({SILVER_ATHLETES})"
DISCIPLINES_PER_COUNTRY = (
    f"SELECT Country, count(DISTINCT Discipline) AS NumberOfDisciplines FROM ({SILVER_ATHLETES}) GROUP BY 1"
)
PARTICIPANTS_PER_COUNTRY_DISCIPLINE = (
    f"SELECT Country, Discipline, count(*) AS NumberOfParticipants FROM ({SILVER_ATHLETES}) GROUP BY 1, 2"
)
TEAMS_PER_COUNTRY = f"SELECT Country, count(DISTINCT TeamName) AS NumberOfTeams FROM ({SILVER_TEAMS}) GROUP BY 1"
MULTI_DISCIPLINE_ATHLETES = f"""
SELECT PersonName, Country, count(DISTINCT Discipline) AS NumberOfDisciplines FROM ({SILVER_ATHLETES})
GROUP BY 1, 2 HAVING count(DISTINCT Discipline) >= 2
"""
COACHES_AND_PARTICIPANTS_BY_COUNTRY = f"""
SELECT coalesce(a.Country, c.Country) AS Country, coalesce(a.n, 0) AS NumberOfParticipants,
       coalesce(c.n, 0) AS NumberOfCoaches
FROM (SELECT Country, count(*) AS n FROM ({SILVER_ATHLETES}) GROUP BY 1) a
FULL OUTER JOIN (SELECT Country, count(*) AS n FROM ({SILVER_COACHES}) GROUP BY 1) c ON a.Country = c.Country
"""
DISCIPLINES_AND_MEDALS_PER_COUNTRY = f"""
SELECT a.Country, a.n AS NumberOfDisciplines, m.t AS TotalMedals
FROM (SELECT Country, count(DISTINCT Discipline) AS n FROM ({SILVER_ATHLETES}) GROUP BY 1) a
LEFT JOIN (SELECT Team_Country, max(Total) AS t FROM ({SILVER_MEDALS}) GROUP BY 1) m ON a.Country = m.Team_Country
"""
PARTICIPANTS_PER_COUNTRY = f"SELECT Country, count(PersonName) AS NumberOfParticipants FROM ({SILVER_ATHLETES}) GROUP BY 1"
NUMBER_OF_DISCIPLINES = f"SELECT DISTINCT Discipline FROM ({SILVER_ATHLETES})"
COACHES_PER_COUNTRY = f"SELECT Country, count(Name) AS NumberOfCoaches FROM ({SILVER_COACHES}) GROUP BY 1"
MEDALS_PER_COUNTRY = f"SELECT Team_Country, Total FROM ({SILVER_MEDALS})"
PARTICIPANTS_PER_DISCIPLINE = (
    f"SELECT Discipline, count(PersonName) AS NumberOfParticipants FROM ({SILVER_ATHLETES}) GROUP BY 1"
)
MALE_AND_FEMALE_PER_DISCIPLINE = f"SELECT Discipline, Female, Male FROM ({SILVER_ENTRIES})"


def _full_load_row(table: str, view: str, silver: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, {_newest_batch(table)} AS batch_id, "
        f"(SELECT count(*) FROM ({_batch_rows(view, table)})) AS rows_read, "
        f"(SELECT count(*) FROM ({silver})) AS rows_loaded"
    )


BRONZE_TO_SILVER_FULL = "\nUNION ALL\n".join(
    [
        _full_load_row("Athletes", "athletes", SILVER_ATHLETES),
        _full_load_row("Coaches", "coaches", SILVER_COACHES),
        _full_load_row("EntriesGender", "entries_gender", SILVER_ENTRIES),
        _full_load_row("Medals", "medals", SILVER_MEDALS),
        _full_load_row("Teams", "teams", SILVER_TEAMS),
    ]
)

_NEWEST_PER_TABLE_DATE = """
(SELECT table_name, process_date, max(batch_id) AS batch_id FROM bronze_files
 WHERE ends_with(name, '.parquet') GROUP BY 1, 2)
"""


def _cleaned_per_date(table: str, alias: str) -> str:
    view, _ = LANDING_COLUMNS[table]
    cleaned = _CLEANERS[table].replace("SELECT DISTINCT ", "SELECT DISTINCT process_date, batch_id, ").format(
        rows=f"SELECT * FROM {view}"
    )
    return f"""
SELECT n.table_name, n.process_date, n.batch_id, count(c.batch_id) AS {alias}
FROM {_NEWEST_PER_TABLE_DATE} n
LEFT JOIN ({cleaned}) c ON c.process_date = n.process_date AND c.batch_id = n.batch_id
WHERE n.table_name = '{table}'
GROUP BY 1, 2, 3
"""


BACKFILL_FULL_LOADS = "\nUNION ALL\n".join(_cleaned_per_date(t, "rows_loaded") for t in LANDING_COLUMNS)
BRONZE_TO_SILVER_INCREMENTAL = "\nUNION ALL\n".join(_cleaned_per_date(t, "rows_appended") for t in LANDING_COLUMNS)

RESUME_INCREMENTAL_LOAD = f"""
WITH per_date AS ({BRONZE_TO_SILVER_INCREMENTAL})
SELECT table_name, max(batch_id) FILTER (WHERE process_date = {_RUN_DATE}) AS batch_id,
       max(rows_appended) FILTER (WHERE process_date = {_RUN_DATE}) AS rows_appended,
       sum(rows_appended) FILTER (WHERE process_date <= {_RUN_DATE}) AS silver_rows
FROM per_date GROUP BY 1
"""

_REPORT_COUNTS = [
    ("top_countries_gold", TOP_COUNTRIES_GOLD),
    ("average_entries_by_gender", SILVER_ENTRIES),
    ("participants_per_country", PARTICIPANTS_PER_COUNTRY),
    ("number_of_disciplines", NUMBER_OF_DISCIPLINES),
    ("coaches_per_country", COACHES_PER_COUNTRY),
    ("medals_per_country", MEDALS_PER_COUNTRY),
    ("participants_per_discipline", PARTICIPANTS_PER_DISCIPLINE),
    ("male_and_female_per_discipline", MALE_AND_FEMALE_PER_DISCIPLINE),
]
SILVER_TO_GOLD = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report_name, (SELECT count(*) FROM ({sql})) AS rows_written" for name, sql in _REPORT_COUNTS
)
RESUME_SILVER_TO_GOLD = f"SELECT report_name, rows_written, rows_written AS gold_rows FROM ({SILVER_TO_GOLD})"
REPUBLISH_GOLD_APPEND = f"{PARTICIPANTS_PER_COUNTRY}\nUNION ALL\n{PARTICIPANTS_PER_COUNTRY}"
REPUBLISH_GOLD_OVERWRITE = PARTICIPANTS_PER_COUNTRY


COUNTRY_NAME_VARIANTS = """
WITH raw AS (
  SELECT Country, 'Athletes' AS t FROM athletes UNION ALL SELECT Country, 'Coaches' FROM coaches
  UNION ALL SELECT Country, 'Teams' FROM teams UNION ALL SELECT Team_Country, 'Medals' FROM medals),
norm AS (SELECT Country, t, trim(regexp_replace(lower(nfc_normalize(Country)), '\\s+', ' ', 'g')) AS k
         FROM raw WHERE Country IS NOT NULL)
SELECT k AS NormalizedCountry, count(DISTINCT Country) AS Spellings, count(*) AS Rows,
       array_to_string(list_sort(list_distinct(list(t))), ',') AS Tables
FROM norm WHERE k <> '' GROUP BY 1 HAVING count(DISTINCT Country) >= 2
"""

BATCH_ARRIVAL_SUMMARY = """
WITH f AS (SELECT table_name, batch_id, process_date, count(*) AS files, CAST(sum(size) AS BIGINT) AS bytes,
                  max(modificationTime) AS last FROM bronze_files WHERE ends_with(name, '.parquet') GROUP BY 1, 2, 3),
r AS (SELECT 'Athletes' AS table_name, batch_id, count(*) AS n FROM athletes GROUP BY 2
      UNION ALL SELECT 'Coaches', batch_id, count(*) FROM coaches GROUP BY 2
      UNION ALL SELECT 'EntriesGender', batch_id, count(*) FROM entries_gender GROUP BY 2
      UNION ALL SELECT 'Medals', batch_id, count(*) FROM medals GROUP BY 2
      UNION ALL SELECT 'Teams', batch_id, count(*) FROM teams GROUP BY 2)
SELECT f.table_name, f.batch_id, f.process_date, make_timestamp(f.batch_id * 1000) AS arrived_at,
       make_timestamp(f.last * 1000) AS last_write, f.files, f.bytes, coalesce(r.n, 0) AS rows
FROM f LEFT JOIN r ON r.table_name = f.table_name AND r.batch_id = f.batch_id
"""


NEWEST_BATCH_ROWS = _batch_rows("athletes", "Athletes")

BRONZE_DATA_FILES = "SELECT * FROM bronze_files WHERE ends_with(name, '.parquet')"

ATHLETES_WITHOUT_BOOKKEEPING = "SELECT PersonName, Country, Discipline, process_date, batch_id, source_file FROM athletes"

TEAMS_WITH_NULL_DEFAULTS = """
SELECT coalesce(TeamName, 'NA') AS TeamName, coalesce(Country, 'NA') AS Country,
       coalesce(Discipline, 'NA') AS Discipline, coalesce(Event, 'NA') AS Event, coalesce(Size, -1) AS Size,
       Budget, Rating, Active, coalesce(Founded, DATE '1900-01-01') AS Founded,
       coalesce(SeenAt, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS SeenAt,
       coalesce(createdDate, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS createdDate,
       coalesce(lastModifiedDate, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS lastModifiedDate,
       process_date, batch_id, source_file
FROM teams
"""

MEDALS_GOLD_AS_INTEGER = f"""
SELECT Team_Country, {_GOLD_STRICT} AS Gold, Silver, Bronze, Total, process_date, batch_id, source_file FROM medals
"""

ZONE_DATABASES = """
SELECT * FROM (VALUES ('silver', 'athletes'), ('silver', 'coaches'), ('silver', 'entriesgender'), ('silver', 'medals'),
  ('silver', 'teams'), ('gold', 'top_countries_gold'), ('gold', 'average_entries_by_gender'),
  ('gold', 'participants_per_country'), ('gold', 'number_of_disciplines'), ('gold', 'coaches_per_country'),
  ('gold', 'medals_per_country'), ('gold', 'participants_per_discipline'), ('gold', 'male_and_female_per_discipline'))
  AS t(zone, table_name)
"""


# Query name → reference SQL.
_NEWEST_OF_DATES = """
(SELECT table_name, process_date, max(batch_id) AS batch_id FROM bronze_files WHERE ends_with(name, '.parquet') GROUP BY 1, 2)
"""

MEDALS_HISTORY_BY_COUNTRY = f"""
WITH states AS (
  SELECT * FROM ({_CLEAN_MEDALS.replace("SELECT DISTINCT ", "SELECT DISTINCT batch_id, ").format(rows="SELECT * FROM medals")})
  QUALIFY row_number() OVER (PARTITION BY Team_Country, batch_id ORDER BY Total DESC, Gold DESC, Silver DESC, Bronze DESC) = 1),
starts AS (
  SELECT * FROM states
  QUALIFY (Total, Gold, Silver, Bronze) IS DISTINCT FROM
    lag((Total, Gold, Silver, Bronze)) OVER (PARTITION BY Team_Country ORDER BY batch_id))
SELECT Team_Country, Gold, Silver, Bronze, Total, batch_id AS valid_from,
       lead(batch_id) OVER (PARTITION BY Team_Country ORDER BY batch_id) AS valid_to
FROM starts
"""


def _quarantined(table: str, fails: str) -> str:
    view = LANDING_COLUMNS[table][0]
    chosen = f"SELECT t.*, {fails} AS fails FROM {view} t JOIN {_NEWEST_OF_DATES} n USING (process_date, batch_id) WHERE n.table_name = '{table}'"
    cleaned = _CLEANERS[table].replace("SELECT DISTINCT ", "SELECT DISTINCT batch_id, ").format(rows=f"SELECT * FROM ({chosen}) WHERE NOT fails")
    return f"""
SELECT '{table}' AS table_name, n.process_date, n.batch_id, coalesce(r.n, 0) AS rows_read,
       coalesce(r.bad, 0) AS rows_quarantined, coalesce(c.n, 0) AS rows_loaded
FROM {_NEWEST_OF_DATES} n
LEFT JOIN (SELECT batch_id, count(*) AS n, count_if(fails) AS bad FROM ({chosen}) GROUP BY 1) r USING (batch_id)
LEFT JOIN (SELECT batch_id, count(*) AS n FROM ({cleaned}) GROUP BY 1) c USING (batch_id)
WHERE n.table_name = '{table}'
"""


_FAILS = {
    "EntriesGender": "coalesce(Female + Male <> Total, false)",
    "Medals": f"coalesce(Gold IS NOT NULL AND NOT coalesce({_GOLD_IS_INT}, false), false) "
    f"OR coalesce({_GOLD_STRICT} + Silver + Bronze <> Total, false)",
}
FULL_LOAD_WITH_QUARANTINE = "\nUNION ALL\n".join(_quarantined(t, f"({_FAILS.get(t, 'false')})") for t in LANDING_COLUMNS)


def _changes(table: str) -> str:
    view = LANDING_COLUMNS[table][0]
    rows = f"SELECT t.* FROM {view} t JOIN {_NEWEST_OF_DATES} n USING (process_date, batch_id) WHERE n.table_name = '{table}'"
    cleaned = _CLEANERS[table].replace("SELECT DISTINCT ", "SELECT DISTINCT process_date, ").format(rows=rows)
    runs = f"SELECT process_date, row_number() OVER (ORDER BY process_date) AS run FROM {_NEWEST_OF_DATES} WHERE table_name = '{table}'"
    silver = f"SELECT run, s.* EXCLUDE (process_date) FROM ({cleaned}) s JOIN ({runs}) USING (process_date)"
    both = f"SELECT * FROM ({silver}) INTERSECT SELECT run + 1 AS run, * EXCLUDE (run) FROM ({silver})"
    return f"""
SELECT '{table}' AS table_name, r.process_date, coalesce(s.n, 0) - coalesce(k.n, 0) AS rows_added,
       coalesce(p.n, 0) - coalesce(k.n, 0) AS rows_removed, coalesce(k.n, 0) AS rows_kept
FROM ({runs}) r
LEFT JOIN (SELECT run, count(*) AS n FROM ({silver}) GROUP BY 1) s ON s.run = r.run
LEFT JOIN (SELECT run, count(*) AS n FROM ({silver}) GROUP BY 1) p ON p.run = r.run - 1
LEFT JOIN (SELECT run, count(*) AS n FROM ({both}) GROUP BY 1) k ON k.run = r.run
"""


SILVER_CHANGES_BY_RUN = "\nUNION ALL\n".join(map(_changes, LANDING_COLUMNS))

PARTICIPANTS_TREND_BY_COUNTRY = f"""
WITH runs AS (SELECT process_date, batch_id FROM {_NEWEST_OF_DATES} WHERE table_name = 'Athletes'),
silver AS ({_CLEAN_ATHLETES.replace("SELECT DISTINCT ", "SELECT DISTINCT process_date, ").format(
    rows="SELECT a.* FROM athletes a JOIN runs USING (process_date, batch_id)")}),
grid AS (SELECT Country, process_date, (SELECT count(*) FROM silver s WHERE s.Country = c.Country AND s.process_date = r.process_date) AS n
         FROM (SELECT DISTINCT Country FROM silver) c, runs r)
SELECT Country, process_date, n AS NumberOfParticipants, n - lag(n) OVER (PARTITION BY Country ORDER BY process_date) AS Change
FROM grid
"""

GOLD_TYPE_CORRECTIONS_BY_BATCH = f"""
SELECT 'Medals' AS table_name, batch_id, 'Gold' AS column_name, Gold AS source_value, count(*) AS rows
FROM medals WHERE Gold IS NOT NULL AND ({_GOLD_STRICT}) IS NULL GROUP BY ALL
"""


def _normal(column: str) -> str:
    return f"trim(regexp_replace(lower(nfc_normalize({column})), '\\s+', ' ', 'g'))"


DELEGATION_OVERVIEW = f"""
WITH people AS (
  SELECT {_normal("Country")} AS Country, {_normal("PersonName")} AS person, NULL AS coach, NULL AS team, NULL AS Total FROM ({SILVER_ATHLETES})
  UNION ALL SELECT {_normal("Country")}, NULL, {_normal("Name")}, NULL, NULL FROM ({SILVER_COACHES})
  UNION ALL SELECT {_normal("Country")}, NULL, NULL, {_normal("TeamName")}, NULL FROM ({SILVER_TEAMS})
  UNION ALL SELECT {_normal("Team_Country")}, NULL, NULL, NULL, Total FROM ({SILVER_MEDALS}))
SELECT Country, count(DISTINCT person) AS Participants, count(DISTINCT coach) AS Coaches, count(DISTINCT team) AS Teams,
       max(Total) AS TotalMedals
FROM people GROUP BY 1
"""

BY_QUERY = {
    "gold_type_corrections_by_batch": GOLD_TYPE_CORRECTIONS_BY_BATCH,
    "delegation_overview": DELEGATION_OVERVIEW,
    "medals_history_by_country": MEDALS_HISTORY_BY_COUNTRY,
    "full_load_with_quarantine": FULL_LOAD_WITH_QUARANTINE,
    "silver_changes_by_run": SILVER_CHANGES_BY_RUN,
    "participants_trend_by_country": PARTICIPANTS_TREND_BY_COUNTRY,
    "bronze_file_manifest": BRONZE_FILE_MANIFEST,
    "latest_batch_per_date": LATEST_BATCH_PER_DATE,
    "latest_file_per_date": LATEST_FILE_PER_DATE,
    "late_arrivals": LATE_ARRIVALS,
    "newest_batch_athletes_raw": NEWEST_BATCH_ATHLETES_RAW,
    "batch_quality_profile": BATCH_QUALITY_PROFILE,
    "schema_drift_by_batch": SCHEMA_DRIFT_BY_BATCH,
    "batch_duplicate_counts": BATCH_DUPLICATE_COUNTS,
    "medals_gold_not_integer": MEDALS_GOLD_NOT_INTEGER,
    "entries_gender_inconsistent": ENTRIES_GENDER_INCONSISTENT,
    "medal_total_inconsistent": MEDAL_TOTAL_INCONSISTENT,
    "athlete_name_variants": ATHLETE_NAME_VARIANTS,
    "participants_per_country_by_date": PARTICIPANTS_PER_COUNTRY_BY_DATE,
    "top_ten_countries_gold": TOP_TEN_COUNTRIES_GOLD,
    "discipline_count": DISCIPLINE_COUNT,
    "disciplines_per_country": DISCIPLINES_PER_COUNTRY,
    "participants_per_country_discipline": PARTICIPANTS_PER_COUNTRY_DISCIPLINE,
    "teams_per_country": TEAMS_PER_COUNTRY,
    "multi_discipline_athletes": MULTI_DISCIPLINE_ATHLETES,
    "coaches_and_participants_by_country": COACHES_AND_PARTICIPANTS_BY_COUNTRY,
    "disciplines_and_medals_per_country": DISCIPLINES_AND_MEDALS_PER_COUNTRY,
    "bronze_to_silver_full": BRONZE_TO_SILVER_FULL,
    "top_countries_gold": TOP_COUNTRIES_GOLD,
    "participants_per_country": PARTICIPANTS_PER_COUNTRY,
    "number_of_disciplines": NUMBER_OF_DISCIPLINES,
    "coaches_per_country": COACHES_PER_COUNTRY,
    "medals_per_country": MEDALS_PER_COUNTRY,
    "participants_per_discipline": PARTICIPANTS_PER_DISCIPLINE,
    "male_and_female_per_discipline": MALE_AND_FEMALE_PER_DISCIPLINE,
    "backfill_full_loads": BACKFILL_FULL_LOADS,
    "bronze_to_silver_incremental": BRONZE_TO_SILVER_INCREMENTAL,
    "resume_incremental_load": RESUME_INCREMENTAL_LOAD,
    "silver_to_gold": SILVER_TO_GOLD,
    "resume_silver_to_gold": RESUME_SILVER_TO_GOLD,
    "republish_gold_append": REPUBLISH_GOLD_APPEND,
    "republish_gold_overwrite": REPUBLISH_GOLD_OVERWRITE,
    "country_name_variants": COUNTRY_NAME_VARIANTS,
    "batch_arrival_summary": BATCH_ARRIVAL_SUMMARY,
    "newest_batch_rows": NEWEST_BATCH_ROWS,
    "bronze_data_files": BRONZE_DATA_FILES,
    "athletes_without_bookkeeping": ATHLETES_WITHOUT_BOOKKEEPING,
    "teams_with_null_defaults": TEAMS_WITH_NULL_DEFAULTS,
    "medals_gold_as_integer": MEDALS_GOLD_AS_INTEGER,
    "zone_databases": ZONE_DATABASES,
}
