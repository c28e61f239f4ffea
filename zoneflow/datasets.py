"""Declared datasets.

``GAMES`` is a multi-games sports-results lake: five landing tables, of which
four feed eight gold reports.  A new dataset is a new :class:`DatasetSpec`;
the jobs need no change.
"""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from zoneflow.operators import quality as Q
from zoneflow.plans import reports as R
from zoneflow.spec import DatasetSpec, ReportSpec, TableSpec


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


_S, _I, _L, _D, _B, _DT, _TS = StringType(), IntegerType(), LongType(), DoubleType(), BooleanType(), DateType(), TimestampType()

ATHLETES = TableSpec(
    "Athletes",
    _schema(("PersonName", _S), ("Country", _S), ("Discipline", _S), ("createdDate", _TS), ("lastModifiedDate", _TS)),
)
COACHES = TableSpec(
    "Coaches",
    _schema(
        ("Name", _S), ("Country", _S), ("Discipline", _S), ("Event", _S), ("createdDate", _TS), ("lastModifiedDate", _TS)
    ),
)
ENTRIES_GENDER = TableSpec(
    "EntriesGender",
    _schema(("Discipline", _S), ("Female", _I), ("Male", _I), ("Total", _I)),
    checks={"Total differs from Female and Male": Q.entries_off_total},
)
# Gold arrives as text in the exports; silver declares it an integer.
MEDALS = TableSpec(
    "Medals",
    _schema(("Team_Country", _S), ("Gold", _S), ("Silver", _I), ("Bronze", _I), ("Total", _I)),
    casts={"Gold": "int"},
    checks={"Gold is no integer": Q.unreadable_gold, "Total differs from the medals": Q.medals_off_total},
)
TEAMS = TableSpec(
    "Teams",
    _schema(
        ("TeamName", _S), ("Country", _S), ("Discipline", _S), ("Event", _S), ("Size", _I), ("Budget", _L),
        ("Rating", _D), ("Active", _B), ("Founded", _DT), ("SeenAt", _TS), ("createdDate", _TS),
        ("lastModifiedDate", _TS),
    ),
)

GAMES_REPORTS = (
    ReportSpec("top_countries_gold", "Medals", R.top_countries_gold, R.order_top_countries),
    ReportSpec("average_entries_by_gender", "EntriesGender", R.average_entries_by_gender),
    ReportSpec(
        "participants_per_country", "Athletes", R.participants_per_country, lambda d: d.orderBy("Country"),
        "sum(NumberOfParticipants)",
    ),
    ReportSpec("number_of_disciplines", "Athletes", R.number_of_disciplines, lambda d: d.orderBy("Discipline")),
    ReportSpec(
        "coaches_per_country", "Coaches", R.coaches_per_country, lambda d: d.orderBy("Country"), "sum(NumberOfCoaches)"
    ),
    ReportSpec(
        "medals_per_country", "Medals", R.medals_per_country, lambda d: d.orderBy("Team_Country", "Total"), "count(*)"
    ),
    ReportSpec(
        "participants_per_discipline", "Athletes", R.participants_per_discipline, lambda d: d.orderBy("Discipline")
    ),
    ReportSpec(
        "male_and_female_per_discipline",
        "EntriesGender",
        R.male_and_female_per_discipline,
        lambda d: d.orderBy("Discipline", "Female", "Male"),
        "count(*)",
    ),
)

# Names in these exports may hold line breaks, so each file is read by one task.
GAMES = DatasetSpec("games", (ATHLETES, COACHES, ENTRIES_GENDER, MEDALS, TEAMS), GAMES_REPORTS, {"multiLine": "true"})

# Customers and their orders.  Keys and amounts get defaults too, so that orders without a customer share one key.
_TRADE_DEFAULTS = {LongType: -1, DoubleType: 0.0}
TRADE = DatasetSpec(
    "trade",
    (
        TableSpec(
            "Customer",
            _schema(("c_custkey", _L), ("c_name", _S), ("c_nationkey", _I), ("c_acctbal", _D), ("c_mktsegment", _S)),
            defaults=_TRADE_DEFAULTS,
        ),
        TableSpec(
            "Orders",
            _schema(
                ("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S), ("o_totalprice", _D), ("o_orderdate", _TS),
                ("o_orderpriority", _S),
            ),
            defaults=_TRADE_DEFAULTS,
        ),
    ),
    (ReportSpec("orders_per_customer", ("Orders", "Customer"), R.orders_per_customer),),
)

DATASETS = {GAMES.name: GAMES, TRADE.name: TRADE}


def dataset(name: str) -> DatasetSpec:
    """The declared dataset ``name``; an unknown name raises before any side effect."""
    if name not in DATASETS:
        raise ValueError(f"unknown dataset {name!r}; declared: {sorted(DATASETS)}")
    return DATASETS[name]


def export_name(table: str) -> str:
    """File stem of a table's export: the folder name in snake case (EntriesGender → entries_gender)."""
    out = []
    for i, ch in enumerate(table):
        if ch.isupper() and i:
            out.append("_")
        out.append(ch.lower())
    return "".join(out)
