"""Dataset declarations, lake paths, name checks and the run clock.

A dataset is a named group of landing tables plus the reports published from
them.  Jobs take a :class:`DatasetSpec` and a :class:`LakePaths`; nothing about
a particular dataset is hard-coded in the jobs themselves.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

# Columns the ingest adds to every bronze row: the stamped run date and the batch id.
PROCESS_DATE = "process_date"
BATCH_ID = "batch_id"
# Name of the landing file a row came from, where a source records it.
SOURCE_FILE = "source_file"
ARRIVAL_COLUMNS = (PROCESS_DATE, BATCH_ID, SOURCE_FILE)

# Audit columns stamped on every silver row.
CREATED_DATE = "CreatedDate"
MODIFIED_DATE = "ModifiedDate"

# Source-system bookkeeping columns dropped on the way to silver (matched ignoring case).
DEFAULT_DROPPED = ("lastModifiedDate", "createdDate")

LOAD_TYPES = ("FL", "IL")  # full load replaces a silver table, incremental load appends

# Zone folders under a lake root, in pipeline order, and the catalog database prefixes of silver and gold.
LANDING_ZONE, BRONZE_ZONE, SILVER_ZONE, GOLD_ZONE = "LandingZone", "BronzeZone", "SilverZone", "GoldZone"
SILVER_DB_PREFIX, GOLD_DB_PREFIX = "silver_db_", "gold_db_"

_NAME = re.compile(r"[A-Za-z0-9_]+")


def validate_dataset_name(name: str) -> str:
    """Return ``name`` if it is safe to use in paths and SQL identifiers, else raise."""
    if not isinstance(name, str) or not _NAME.fullmatch(name):
        raise ValueError(f"invalid dataset name {name!r}: use letters, digits and '_' only")
    return name


def validate_load_type(load_type: str) -> str:
    if load_type not in LOAD_TYPES:
        raise ValueError(f"invalid load type {load_type!r}: expected one of {LOAD_TYPES}")
    return load_type


def run_instant(run_ts: _dt.datetime | None = None) -> _dt.datetime:
    """The run timestamp as a UTC instant in whole seconds (default: now).

    One value is taken per run and handed to every stage, so all tables of a
    run carry the same audit time and a run never straddles midnight.
    """
    if run_ts is None:
        run_ts = _dt.datetime.now(_dt.timezone.utc)
    elif run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=_dt.timezone.utc)
    return run_ts.astimezone(_dt.timezone.utc).replace(microsecond=0)


def run_date_of(run_ts: _dt.datetime) -> str:
    """The ``yyyy-MM-dd`` run date stamped on bronze rows ingested at ``run_ts``."""
    return run_instant(run_ts).strftime("%Y-%m-%d")


def batch_id_of(run_ts: _dt.datetime) -> int:
    """Batch id of an ingest run: its run timestamp in epoch milliseconds."""
    return int(run_instant(run_ts).timestamp() * 1000)


@dataclass(frozen=True)
class TableSpec:
    """One landing table.

    ``name`` is the folder name (``Athletes``); ``schema`` declares the landing
    columns in file order; ``casts`` corrects columns that arrive with the wrong
    type (applied before null defaults); ``drop`` lists bookkeeping columns that
    do not reach silver.  ``defaults`` maps a Spark type class to the value that replaces nulls
    of that type, beside or instead of the usual ones.  ``checks`` names conditions that are true for
    stored rows that can't be right.
    """

    name: str
    schema: StructType
    casts: Mapping[str, str] = field(default_factory=dict)
    drop: tuple[str, ...] = DEFAULT_DROPPED
    defaults: Mapping[type, object] = field(default_factory=dict)
    checks: Mapping[str, Callable[[], Column]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def bronze_schema(self) -> StructType:
        """Landing columns plus the two bronze partition columns."""
        return StructType(
            list(self.schema.fields)
            + [StructField(PROCESS_DATE, StringType(), False), StructField(BATCH_ID, LongType(), False)]
        )


@dataclass(frozen=True)
class ReportSpec:
    """A gold report: ``build`` maps the silver table ``source``, or several in order, to the report.

    ``order`` is the presentation order; a table scan promises no order, so
    readers of the gold table sort by it again.  ``source_rows`` is an SQL aggregate over the
    gold table that gives the number of source rows behind one copy of the report.
    """

    name: str
    source: str | tuple[str, ...]
    build: Callable[..., DataFrame]
    order: Callable[[DataFrame], DataFrame] | None = None
    source_rows: str | None = None

    @property
    def sources(self) -> tuple[str, ...]:
        return (self.source,) if isinstance(self.source, str) else self.source

    @property
    def folder(self) -> str:
        """Gold folder name: the CamelCase form of the table name."""
        return "".join(part[:1].upper() + part[1:] for part in self.name.split("_"))


@dataclass(frozen=True)
class DatasetSpec:
    name: str
    tables: tuple[TableSpec, ...]
    reports: tuple[ReportSpec, ...] = ()
    csv_options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        validate_dataset_name(self.name)

    def table(self, name: str) -> TableSpec:
        for t in self.tables:
            if t.name == name:
                return t
        raise KeyError(f"dataset {self.name!r} has no table {name!r}")

    def report(self, name: str) -> ReportSpec:
        for r in self.reports:
            if r.name == name:
                return r
        raise KeyError(f"dataset {self.name!r} has no report {name!r}")

    def renamed(self, name: str) -> DatasetSpec:
        """The same declaration under another dataset name (own paths and databases)."""
        return DatasetSpec(name, self.tables, self.reports, self.csv_options)


@dataclass(frozen=True)
class LakePaths:
    """Zone folders and catalog databases of one dataset under one lake root URI."""

    root: str
    dataset: str

    def __post_init__(self):
        validate_dataset_name(self.dataset)

    def _zone(self, zone: str) -> str:
        return f"{self.root.rstrip('/')}/{zone}/{self.dataset}"

    def landing(self, table: str) -> str:
        return f"{self._zone(LANDING_ZONE)}/{table}"

    def bronze(self, table: str) -> str:
        return f"{self._zone(BRONZE_ZONE)}/{table}"

    def bronze_batch(self, table: str, process_date: str, batch_id: int) -> str:
        return f"{self.bronze(table)}/{PROCESS_DATE}={process_date}/{BATCH_ID}={batch_id}"

    def silver(self, table: str) -> str:
        return f"{self._zone(SILVER_ZONE)}/{table}"

    def gold(self, folder: str) -> str:
        return f"{self._zone(GOLD_ZONE)}/{folder}"

    def quarantine(self, table: str) -> str:
        """Stored rows that failed a check, by run date and batch."""
        return f"{self._zone('Quarantine')}/{table}"

    def changes(self, table: str) -> str:
        """Rows that full loads added to and removed from a silver table, by run date."""
        return f"{self._zone('Changes')}/{table}"

    def run_log(self, job: str) -> str:
        return f"{self._zone('RunLog')}/{job}"

    def catalog_location(self, database: str) -> str:
        return f"{self.root.rstrip('/')}/Catalog/{database}.db"

    @property
    def silver_db(self) -> str:
        return f"{SILVER_DB_PREFIX}{self.dataset}".lower()

    @property
    def gold_db(self) -> str:
        return f"{GOLD_DB_PREFIX}{self.dataset}".lower()
