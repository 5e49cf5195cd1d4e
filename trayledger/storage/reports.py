"""Report tables, stored in presentation order and partitioned by month."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayledger.operators.ranking import ROW_NUMBER_BITS, run_row_offset
from trayledger.operators.sizes import estimate_task_count
from trayledger.storage.tables import PeriodPartitionedTable


class ReportColumn(NamedTuple):
    """A report column. The heading defaults to the column name."""

    name: str
    type: str
    heading: str | None = None


@dataclass(frozen=True)
class ReportLayout:
    """A report's file name, columns and sort order.

    ``repeating`` lists the columns that rarely change between consecutive rows. They are placed
    next to each other during the sort to improve compression.
    """

    name: str
    fields: tuple[ReportColumn, ...]
    order: tuple[str, ...]
    order_only_on_paper: bool = False
    repeating: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names, in output order."""
        return [field.name for field in self.fields]

    @property
    def headings(self) -> list[str]:
        """The header row of a workbook."""
        return [field.heading or field.name for field in self.fields]

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the report's schema."""
        columns_ddl = ", ".join(f"{field.name} {field.type}" for field in self.fields)
        return spark.createDataFrame([], f"period date, {columns_ddl}")


class ReportTable:
    """A stored report. Reading a month's files in name order yields the layout's sort order."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: ReportLayout,
        sort_on_write: bool = True,
    ) -> None:
        self.layout = layout
        self.path = path
        self._in_order = sort_on_write
        self._table = PeriodPartitionedTable(spark, path)

    def replace(self, report_df: DataFrame, periods: Collection[date] = ()) -> None:
        """Sort and write a report, overwriting partitions as `PeriodPartitionedTable.replace` does.

        Columns outside the sort order act as tiebreakers. This makes the order deterministic and
        lets range partitioning split a heavily skewed account across partitions.
        """
        if self._in_order:
            report_df = self._sorted(report_df)
        self._table.replace(
            report_df.withColumn("position", F.monotonically_increasing_id()), periods
        )

    def _sorted(self, report_df: DataFrame) -> DataFrame:
        """Sort a report, scaling an itemised report's partition count with size to avoid spills."""
        sort_keys = dict.fromkeys([*self.layout.order, *self.layout.columns])
        sort_order = ["period", *map(F.asc_nulls_last, sort_keys)]
        column_order = dict.fromkeys(
            ["period", *self.layout.repeating, *sort_keys, *report_df.columns]
        )
        df = report_df.select(*column_order)
        if (
            self.layout.repeating
            and (num_partitions := estimate_task_count(report_df)) > 1
        ):
            df = df.repartitionByRange(
                num_partitions, *sort_order
            ).sortWithinPartitions(*sort_order)
        else:
            df = df.orderBy(*sort_order)
        return df.select(*report_df.columns)

    def read(self) -> DataFrame:
        """Read the stored rows for all months."""
        return self._table.read().drop("position")

    def read_numbered(self, periods: Collection[date]) -> DataFrame:
        """Read the given months, adding a zero-based ``line`` number within each month.

        Each sort task wrote consecutive positions, so numbering needs only one offset per task
        and month, avoiding a window over all rows.
        """
        partition_id = F.shiftright("position", ROW_NUMBER_BITS)
        df = self._table.read_periods(periods).withColumn("run", partition_id)
        offsets_df = (
            df.groupBy("period", "run")
            .agg(F.count("*").alias("size"), F.min("position").alias("first"))
            .withColumn(
                "offset", run_row_offset(["period"], "run", "size") - F.col("first")
            )
        )
        return df.join(F.broadcast(offsets_df), ["period", "run"]).select(
            "period",
            (F.col("position") + F.col("offset")).alias("line"),
            *self.layout.columns,
        )
