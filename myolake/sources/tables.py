"""Readers for the raw tables, each with its declared schema.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of part files). Callers pass the
root; Catalyst prunes columns and pushes filters into the Parquet scan.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from myolake import schemas

TABLE_SCHEMAS = {
    "crm_customers": schemas.CRM_CUSTOMERS,
    "emg_readings": schemas.EMG_READINGS,
    "emg_feed_text": schemas.EMG_FEED_TEXT,
    "crm_cdc_messages": schemas.CRM_CDC_MESSAGES,
    "daily_usage_reports": schemas.DAILY_USAGE_REPORTS,
    "stored_report_docs": schemas.STORED_REPORT_DOCS,
    "report_requests": schemas.REPORT_REQUESTS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """The raw tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def stream_source(self, name: str) -> tuple[str, str | None]:
        """(folder, file glob) for a file stream over a table: a table stored as a single local
        file is watched through its folder with a glob matching the file."""
        path = self.path(name)
        if "://" not in path and os.path.isfile(path):
            return os.path.dirname(path), os.path.basename(path)
        return path, None
