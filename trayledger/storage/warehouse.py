"""Tables persisted between job runs, under one root directory."""

from typing import Self

from pyspark.sql import SparkSession

from trayledger.storage.reports import ReportLayout, ReportTable
from trayledger.storage.scratch import create_shared_folder
from trayledger.storage.tables import PeriodPartitionedTable, UnpartitionedTable


class Warehouse:
    """Catalog of a site's intermediate and output tables. Only one job may write at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.log = PeriodPartitionedTable(spark, f"{root}/log")
        self.imported_log = PeriodPartitionedTable(spark, f"{root}/imported_log")
        self.rejected_log_files = UnpartitionedTable(
            spark, f"{root}/rejected_log_files"
        )
        self.members = UnpartitionedTable(spark, f"{root}/members")
        self.member_changes = UnpartitionedTable(spark, f"{root}/member_changes")
        self.rejected_member_files = UnpartitionedTable(
            spark, f"{root}/rejected_member_files"
        )
        self.skipped_workbooks = UnpartitionedTable(spark, f"{root}/skipped_workbooks")
        self.tariffs = PeriodPartitionedTable(spark, f"{root}/tariffs")
        self.swipes = PeriodPartitionedTable(spark, f"{root}/swipes")
        self.reader_counts = PeriodPartitionedTable(spark, f"{root}/reader_counts")
        self.charges = PeriodPartitionedTable(spark, f"{root}/charges")
        self.statements = PeriodPartitionedTable(spark, f"{root}/statements")
        self.card_sketches = PeriodPartitionedTable(spark, f"{root}/card_sketches")
        self.backfill_ledger = PeriodPartitionedTable(spark, f"{root}/backfill_ledger")

    @classmethod
    def fresh(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the cluster's shared directory."""
        return cls(spark, create_shared_folder(spark, "warehouse"))

    def report(self, layout: ReportLayout, for_export: bool = True) -> ReportTable:
        """Return the table for a monthly report. Some layouts are only sorted for export."""
        needs_sort = for_export or not layout.order_only_on_paper
        return ReportTable(
            self.spark, f"{self.root}/reports/{layout.name}", layout, needs_sort
        )
