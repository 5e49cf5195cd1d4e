"""Parse and validate headerless CSV exports of the swipe log and the member list.

An export has one record per line. A field is either unquoted or fully double-quoted with inner
quotes doubled. An unquoted empty field is null and a quoted one is the empty string, a distinction
that affects billing. Spark's CSV source skips empty lines, repairs bad quoting and drops NUL
characters, so the files are read as text and parsed against the schema with built-in expressions.

Lines are ordered within their ``dump_file`` by ``block``, then ``position``. This lets a large
file be read in parallel without numbering its lines first.

Two behaviours of Spark's text source need separate checks. It skips subdirectories and names that
start with ``_`` or ``.``, which mark incomplete uploads; these are rejected with reason ``name``.
It also strips a byte order mark (BOM), which is invalid in an ``id`` and so makes line 1 malformed.
"""

import logging
import posixpath
from codecs import BOM_UTF8
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType, TimestampNTZType

from trayledger.operators.joins import broadcast_if_small
from trayledger.operators.ranking import first_per_key, run_row_offset
from trayledger.operators.totals import union_by_name
from trayledger.sources.streams import create_file_stream_reader
from trayledger.storage.files import Folder
from trayledger.storage.scratch import materialize_with_metric

logger = logging.getLogger(__name__)

_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_DAY_FIRST_TIMESTAMP_PATTERN = (
    r"\A\d\d-\d\d-(?!0000)\d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
)
REJECTION_SCHEMA = (
    "dump_file string, malformed_lines bigint, line_no bigint, reason string"
)


@dataclass(frozen=True)
class ValidatedDumps:
    """A validated set of export files. Each file is either fully loaded or rejected."""

    schema: StructType
    records: DataFrame
    rejected_files: DataFrame

    def latest(self, earlier: DataFrame | None = None) -> DataFrame:
        """Return the latest record per id, by file name then line order, with its ``dump_file``.

        ``earlier`` is this method's result for other files, merged in before deduplication.
        """
        records_df = (
            self.records if earlier is None else union_by_name(self.records, earlier)
        )
        newest_first = [F.desc(name) for name in ("dump_file", "block", "position")]
        latest_df = first_per_key(records_df, self.schema.names[:1], newest_first)
        return latest_df.select(*self.schema.names, "dump_file")


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).when(field != "", field)


def _parse_id(text: Column) -> Column:
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def _parse_timestamp(text: Column) -> Column:
    iso = F.concat(
        text.substr(7, 4), text.substr(3, 4), text.substr(1, 2), text.substr(11, 9)
    )
    return F.when(
        text.rlike(_DAY_FIRST_TIMESTAMP_PATTERN), iso.try_cast("timestamp_ntz")
    )


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each ``line`` into the schema's columns, setting ``reason`` for malformed lines.

    The reason is the first check that fails: ``fields``, ``id`` or ``time``.
    """
    is_well_formed = F.col("line").rlike(
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(schema) - 1}}}\z"
    )
    tokens = F.regexp_extract_all(
        F.concat("line", F.lit(",")), F.lit(rf"\G({_CSV_FIELD_PATTERN}),")
    )
    # Explode a one-element array so Catalyst does not repeat the split in every downstream filter.
    fields_df = lines_df.withColumn(
        "fields", F.explode(F.array(F.when(is_well_formed, tokens)))
    )
    unquoted_df = fields_df.withColumns(
        {
            name: _unquote(F.get("fields", index))
            for index, name in enumerate(schema.names)
        }
    )
    typed_columns = {}
    reason = F.when(F.col("fields").isNull(), "fields")
    for field in schema:
        text = F.col(field.name)
        if field.dataType == LongType():
            typed_columns[field.name] = _parse_id(text)
            reason = reason.when(typed_columns[field.name].isNull(), "id")
        elif field.dataType == TimestampNTZType():
            typed_columns[field.name] = _parse_timestamp(text)
            reason = reason.when(
                text.isNotNull() & typed_columns[field.name].isNull(), "time"
            )
    return unquoted_df.withColumns(typed_columns | {"reason": reason}).drop(
        "fields", "line"
    )


def find_malformed_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the ``dump_file``, ``line_no`` and ``reason`` of each malformed line."""
    return (
        parse_lines(lines_df, schema).select("dump_file", "line_no", "reason").dropna()
    )


def validate_lines(
    lines_df: DataFrame, schema: StructType, file_rejections: Collection[tuple] = ()
) -> ValidatedDumps:
    """Reject and log every file with a malformed line, and parse the remaining files.

    ``file_rejections`` holds `REJECTION_SCHEMA` rows for errors not detectable from the lines.
    """
    parsed_df = parse_lines(lines_df, schema)
    rejected_df = _summarize_rejected_files(parsed_df)
    if file_rejections:
        combined_df = rejected_df.union(
            lines_df.sparkSession.createDataFrame(file_rejections, REJECTION_SCHEMA)
        )
        rejected_df = first_per_key(combined_df, ["dump_file"], ["line_no", "reason"])
    rejected_df, rejected_count = materialize_with_metric(rejected_df, F.count("*"))
    records_df = parsed_df.drop("reason")
    if rejected_count:
        logger.warning("%d export file(s) rejected", rejected_count)
        for rejection in rejected_df.toLocalIterator():
            location = f" in line {rejection.line_no}" if rejection.line_no else ""
            logger.warning(
                "%s: bad %s%s", rejection.dump_file, rejection.reason, location
            )
        records_df = records_df.join(
            broadcast_if_small(rejected_df), "dump_file", "left_anti"
        )
    return ValidatedDumps(schema, records_df, rejected_df)


def _summarize_rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return each invalid file's malformed line count and its first error's line number and reason.

    Line numbers are derived from counts per block and reason, without numbering every line.
    """
    error_position = F.when(F.col("reason").isNotNull(), F.col("position"))
    block_counts_df = parsed_df.groupBy("dump_file", "block", "reason").agg(
        F.count("*").alias("lines"), F.min("position").alias("position")
    )
    line_no = run_row_offset(["dump_file"], "block", "lines") + F.col("offset") + 1
    return (
        block_counts_df.groupBy("dump_file", "block")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum(F.when(error_position.isNotNull(), F.col("lines"))).alias(
                "malformed_lines"
            ),
            (F.min(error_position) - F.min("position")).alias("offset"),
            F.min_by("reason", error_position).alias("reason"),
        )
        .withColumn("line_no", line_no)
        .dropna(subset="reason")
        .groupBy("dump_file")
        .agg(
            F.sum("malformed_lines").alias("malformed_lines"),
            F.min("line_no").alias("line_no"),
            F.min_by("reason", "line_no").alias("reason"),
        )
    )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Select ``uri``, ``dump_file``, ``block`` and ``line`` from a text source."""
    encoded_name = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return text_df.select(
        F.col("_metadata.file_path").alias("uri"),
        F.url_decode(encoded_name).alias("dump_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )


def with_line_position(lines_df: DataFrame) -> DataFrame:
    """Add ``position`` to the output of `with_file_metadata`. Must run before any shuffle."""
    return lines_df.withColumn("position", F.monotonically_increasing_id())


def find_files_with_bom(spark: SparkSession, uris: Iterable[str]) -> list[tuple]:
    """Return a rejection row for each file that starts with a UTF-8 BOM."""
    split_paths = (posixpath.split(unquote(uri)) for uri in uris)
    return [
        (name, 1, 1, "id")
        for parent_dir, name in split_paths
        if Folder(spark, parent_dir).starts_with(name, BOM_UTF8)
    ]


def find_ignored_files(spark: SparkSession, path: str) -> list[tuple]:
    """Return a rejection row for each non-empty directory entry that Spark would skip."""
    folder = Folder(spark, path)
    listed_names = folder.names()
    scanned_names = {
        posixpath.basename(unquote(uri)) for uri in spark.read.text(path).inputFiles()
    }
    skipped_names = (name for name in listed_names if name not in scanned_names)
    return [
        (name, None, None, "name") for name in skipped_names if folder.size_of(name)
    ]


def read_dump_folder(
    spark: SparkSession, path: str, schema: StructType
) -> ValidatedDumps:
    """Read and validate a directory of exports. Every file is either loaded or reported."""
    text_df = spark.read.text(path)
    file_rejections = find_files_with_bom(
        spark, text_df.inputFiles()
    ) + find_ignored_files(spark, path)
    return validate_lines(
        with_line_position(with_file_metadata(text_df).drop("uri")),
        schema,
        file_rejections,
    )


def stream_dump_folder(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines from existing and newly arriving export files in a directory."""
    for name, *_ in find_ignored_files(spark, path):
        logger.warning("%s is not read under this name", name)
    return create_file_stream_reader(spark).text(path)


def read_dump_table(lines_df: DataFrame, schema: StructType) -> ValidatedDumps:
    """Validate exports stored as a table of ``dump_file``, ``line_no`` and ``line``."""
    return validate_lines(
        lines_df.withColumns({"block": F.lit(0), "position": F.col("line_no")}), schema
    )
