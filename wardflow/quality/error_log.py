"""Error tables that collect invalid rows for manual review."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators.joins import anti_join
from wardflow.storage.table import Table


@dataclass(frozen=True)
class ErrorLog:
    """One append-only table per error type, under a shared root directory."""

    spark: SparkSession
    root: str

    def record(self, error_type: str, findings: DataFrame) -> DataFrame:
        """Append findings not already logged, preserving duplicates, and return the full log."""
        table = Table(self.spark, f"{self.root}/{error_type}")
        if table.exists():
            findings = anti_join(findings, table.read().distinct())
        table.append(findings)
        return table.read()
