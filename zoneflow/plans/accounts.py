"""Row accounts of a finished run: every bronze row of its date is found again in silver and gold, or explained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.operators.cleaning import clean_rows, dedup_rows
from zoneflow.plans.jobs import in_parallel, lake_bronze, read_gold
from zoneflow.sinks.runlog import RunLog
from zoneflow.sources.files import table_scan
from zoneflow.spec import BATCH_ID, PROCESS_DATE, DatasetSpec, LakePaths

ACCOUNTS = (
    "table_name string, bronze_rows bigint, superseded_rows bigint, duplicate_rows bigint, silver_rows bigint, gold_rows bigint"
)


class ZoneAccountError(ValueError):
    """A zone holds fewer or more rows of a table than the zone before it accounts for."""


def verify_zones(
    spark: SparkSession,
    dataset: DatasetSpec,
    lake: LakePaths,
    process_date: str | None = None,
    fmt: str = "parquet",
    parallelism: int = 4,
) -> DataFrame:
    """Account for the rows of a run date after a full load without quarantine and one publish.

    Per table: the date's bronze rows, those of batches that a newer one supersedes, those that cleaning
    merges away, and the rows of silver and gold.  Bronze is held against what its ingests recorded, silver
    against the newest batch cleaned anew, and gold against silver by the report that accounts for the table
    (null if none does).  The first difference raises :class:`ZoneAccountError`, naming table and zone.
    """
    bronze = lake_bronze(spark, dataset, lake)
    date = process_date or bronze.latest_run_date()
    batches = [r[0] for r in bronze.listing(date).where(F.col(PROCESS_DATE) == date).select(BATCH_ID).distinct().collect()]
    if not batches:
        raise ZoneAccountError(f"bronze holds no batch of {date}")
    log = RunLog(spark, lake.run_log("landing_to_bronze"))
    ingested = {b: log.committed(str(b)) for b in batches}

    def check(table: str, zone: str, found: int, expected: int) -> None:
        if found != expected:
            raise ZoneAccountError(f"{table}: {zone} holds {found} rows of {date}, {expected} expected")

    def account(name: str) -> tuple:
        rows = bronze.rows(name).where(F.col(PROCESS_DATE) == date)
        stored = {r[0]: r[1] for r in rows.groupBy(BATCH_ID).count().collect()}
        for b in batches:
            check(name, f"bronze batch {b}", stored.get(b, 0), ingested[b].get(name) or 0)
        newest = rows.where(F.col(BATCH_ID) == max(batches))
        cleaned = dedup_rows(clean_rows(newest, dataset.table(name))).count()
        silver = table_scan(spark, lake.silver(name), fmt).count()
        check(name, "silver", silver, cleaned)
        gold = None
        for report in dataset.reports:
            if report.source == name and report.source_rows:
                gold = read_gold(spark, dataset, lake, report.name, fmt).agg(F.expr(report.source_rows)).first()[0] or 0
                check(name, f"gold {report.name}", gold, silver)
        every, last = sum(stored.values()), stored.get(max(batches), 0)
        return (name, every, every - last, last - cleaned, silver, gold)

    return spark.createDataFrame(in_parallel(account, [t.name for t in dataset.tables], parallelism), ACCOUNTS)
