"""Structured Streaming versions of the pipeline stages.

* :func:`ingest_landing_stream` – landing CSV files → bronze Parquet as they arrive;
* :func:`clean_to_silver_stream` – each arriving bronze micro-batch cleaned and appended to silver;
* :func:`running_counts_stream` – counts per key kept current as rows are appended;
* :func:`latest_by_key_stream` – the current row per key, upserted per micro-batch;
* :func:`watermarked_counts_stream` – rows and batches per run date, late batches dropped.

Every query keeps its progress in a checkpoint folder, so a stop and restart
neither skips nor repeats input.  Sinks written through ``foreachBatch`` are
made exactly-once by recording each committed epoch (or by replacing a whole
versioned result), since a restarted query may replay its last epoch.
"""

from zoneflow.streaming.queries import (
    VersionedTable,
    clean_to_silver_stream,
    ingest_landing_stream,
    running_counts_stream,
    watermarked_counts_stream,
)

__all__ = [
    "VersionedTable",
    "clean_to_silver_stream",
    "ingest_landing_stream",
    "running_counts_stream",
    "watermarked_counts_stream",
]
