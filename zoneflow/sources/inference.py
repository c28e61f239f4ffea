"""What types Spark's CSV inference gives the columns of landing exports.

Declared schemas are the remedy for inference drift (an all-empty column reads
as text, one large value turns an int column into bigint); this report shows
where the drift happens, batch by batch.  Each folder is read by one
distributed inference pass.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from zoneflow.sources.files import csv_scan


def inferred_types(
    spark: SparkSession,
    folders: Mapping[tuple[str, int], str],
    options: Mapping[str, str] | None = None,
    parallelism: int = 16,
) -> DataFrame:
    """One row per (table, batch, column): the Spark type inferred from that batch's CSV files.

    ``folders`` maps (table name, batch id) to the folder holding the batch's files.
    Independent folders are inferred as up to ``parallelism`` concurrent jobs.
    """
    def infer(item):
        (table, batch_id), path = item
        schema = csv_scan(spark, path, None, options).schema
        return [(table, batch_id, f.name, f.dataType.simpleString()) for f in schema.fields]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = [r for found in pool.map(infer, sorted(folders.items())) for r in found]
    return spark.createDataFrame(
        rows, "table_name string, batch_id bigint, column_name string, inferred_type string"
    )
