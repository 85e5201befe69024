"""Data lake layout: three zones under one root, each with its own database."""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from trendlake.catalog import Table
from trendlake.schemas import CATEGORY_FOLDER, STATISTICS_FOLDER
from trendlake.storage import create_scratch_folder


@dataclass(frozen=True)
class Lake:
    """A data lake with raw (source files), clean (typed Parquet) and analytics (report) zones."""

    root: str
    raw_database: str = "trending_raw"
    clean_database: str = "trending_clean"
    analytics_database: str = "trending_analytics"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty, isolated lake in shared storage for runs that must avoid real tables."""
        prefix = f"scratch_{uuid.uuid4().hex[:12]}"
        root = create_scratch_folder(spark, "lake")
        return cls(root, f"{prefix}_raw", f"{prefix}_clean", f"{prefix}_analytics")

    @property
    def raw_zone(self) -> str:
        return f"{self.root}/raw"

    @property
    def raw_statistics(self) -> Table:
        return self.raw_table(STATISTICS_FOLDER, "region")

    @property
    def raw_categories(self) -> Table:
        return self.raw_table(CATEGORY_FOLDER)

    @property
    def clean_statistics(self) -> Table:
        return self.clean_table("raw_statistics", "region")

    @property
    def clean_categories(self) -> Table:
        return self.clean_table("cleaned_statistics_reference_data")

    @property
    def analytics(self) -> Table:
        return self.analytics_table("final_analytics", "region", "category_id")

    def raw_table(self, name: str, *partition_by: str) -> Table:
        return self._table("raw", self.raw_database, name, partition_by)

    def clean_table(self, name: str, *partition_by: str) -> Table:
        return self._table("clean", self.clean_database, name, partition_by)

    def analytics_table(self, name: str, *partition_by: str) -> Table:
        return self._table("analytics", self.analytics_database, name, partition_by)

    def progress_folder(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.root}/progress/{job_name}"

    def _table(
        self, zone: str, database: str, name: str, partition_by: tuple[str, ...]
    ) -> Table:
        # Keep database locations outside the zones so that dropping a database deletes no data.
        database_path = f"{self.root}/databases/{database}"
        return Table(
            database, name, f"{self.root}/{zone}/{name}", partition_by, database_path
        )
