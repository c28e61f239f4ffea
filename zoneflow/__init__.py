"""zoneflow: layered data-lake pipelines on Spark.

Delimited exports land in a landing zone, are ingested into date- and
batch-partitioned Parquet (bronze), cleaned batch by batch into catalog
tables (silver) and published as report tables (gold).  Every step is a
DataFrame transformation or a Spark write; datasets are declared in
:mod:`zoneflow.spec` rather than hard-coded.
"""

from zoneflow.spec import DatasetSpec, LakePaths, ReportSpec, TableSpec, validate_dataset_name

__all__ = ["DatasetSpec", "LakePaths", "ReportSpec", "TableSpec", "validate_dataset_name"]
