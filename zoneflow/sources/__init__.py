"""Readers: landing CSV, bronze folders and their listing, silver and gold tables."""

from zoneflow.sources.bronze import Bronze
from zoneflow.sources.files import csv_scan, list_files, table_scan

__all__ = ["Bronze", "csv_scan", "list_files", "table_scan"]
