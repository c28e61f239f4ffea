"""Analyses that promise an order return their rows in it (bag comparisons cannot see order)."""

import pytest

from zoneflow.plans import queries as Q

ASC = {
    "participants_per_country": ["Country"],
    "participants_per_discipline": ["Discipline"],
    "number_of_disciplines": ["Discipline"],
    "coaches_per_country": ["Country"],
    "medals_per_country": ["Team_Country"],
    "male_and_female_per_discipline": ["Discipline"],
    "disciplines_per_country": ["Country"],
    "teams_per_country": ["Country"],
    "participants_per_country_discipline": ["Country", "Discipline"],
    "coaches_and_participants_by_country": ["Country"],
    "disciplines_and_medals_per_country": ["Country"],
    "participants_per_country_by_date": ["process_date", "Country"],
}


def codepoints(s):
    return [ord(c) for c in s]


@pytest.mark.parametrize("name", sorted(ASC))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ascending_order(spark, request, which, name):
    rows = getattr(Q, name)(spark, request.getfixturevalue(which)).collect()
    keys = [[codepoints(r[c]) for c in ASC[name]] for r in rows]
    assert keys == sorted(keys)


def test_gold_first_then_country(spark, sf001):
    for name in ("top_countries_gold", "top_ten_countries_gold"):
        rows = getattr(Q, name)(spark, sf001).collect()
        keys = [(-r["Gold"], codepoints(r["Team_Country"])) for r in rows]
        assert keys == sorted(keys), name


def test_multi_discipline_order(spark, sf001):
    rows = Q.multi_discipline_athletes(spark, sf001).collect()
    keys = [(-r["NumberOfDisciplines"], codepoints(r["PersonName"]), codepoints(r["Country"])) for r in rows]
    assert keys == sorted(keys)


def test_manifest_newest_first(spark, sf001):
    times = [r["UpdatedTime"] for r in Q.bronze_file_manifest(spark, sf001).collect()]
    assert times == sorted(times, reverse=True)
