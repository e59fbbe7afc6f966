"""The staging table and the report tables.

Layout under a root folder (shared storage on a cluster)::

    <root>/<staging_db>/stg_weather_detail_info/reading_date=.../   staging, append only
    <root>/<staging_db>/stg_weather_detail_info-v-<stamp>-<id>/      staging after it was replaced as a whole
    <root>/<report_db>/<report>/v-<stamp>-<id>/                      one folder per report version

Staging appends are single Spark write jobs: the output committer publishes a
job's files only when the whole job succeeds, so a failed append leaves the
table unchanged.  A report is replaced by writing a complete new version folder
and only then pointing the catalog table at it; readers take the newest version
whose ``_SUCCESS`` marker exists, so a failed refresh leaves the old report
readable.  Staging is replaced in the same way.  Older history that lives elsewhere (for example the originally
landed files) can be attached read-only as ``history``; a replacement takes it in.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions.time import reading_date
from stratus.schemas import (
    DAILY_SUMMARY_COLUMNS, MONTHLY_PEAK_COLUMNS, STAGING_COLUMNS, STAGING_FIELDS, TEXT_LIMITS,
)
from stratus.session import ScratchTables, complete_folders, path_exists

# Shares that the dates of a staging write are dealt out to, at least.
DATE_SHARES = 200

STAGING_TABLE = "stg_weather_detail_info"
MONTHLY_PEAK_TABLE = "agg_max_temp_location"
DAILY_SUMMARY_TABLE = "agg_weather_details"

# Report tables: id column and data columns.
VERSIONS_TABLE = "_report_versions"
REPORTS = {
    MONTHLY_PEAK_TABLE: ("max_temp_loc_id", MONTHLY_PEAK_COLUMNS),
    DAILY_SUMMARY_TABLE: ("agg_weather_dtl_id", DAILY_SUMMARY_COLUMNS),
}

_SQL_TYPES = {
    "decimal(10,7)": "DECIMAL(10,7)", "decimal(18,2)": "DECIMAL(18,2)", "bigint": "BIGINT", "int": "INT",
    "timestamp_ntz": "TIMESTAMP_NTZ", "boolean": "BOOLEAN", "date": "DATE", "string": "STRING",
}


def _ddl_type(name: str, t: T.DataType) -> str:
    if name in TEXT_LIMITS:
        return f"VARCHAR({TEXT_LIMITS[name]})"
    return _SQL_TYPES.get(t.simpleString(), t.simpleString().upper())


def audit_columns(df: DataFrame, loaded_at) -> DataFrame:
    """Stamp rows as active with one load time (UTC wall time, or an aware datetime) for the whole write."""
    if isinstance(loaded_at, _dt.datetime) and loaded_at.tzinfo is not None:
        loaded_at = loaded_at.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    # As text, since a literal of a datetime would be shifted by the session's time zone.
    return df.withColumns({"is_active": F.lit(True), "created_at": F.lit(str(loaded_at)).cast("timestamp_ntz")})


def _by_date(rows: DataFrame) -> DataFrame:
    """Staging rows with their partition column, laid out for a partitioned write.

    Rows of a date go to one task, and Spark cuts or joins the tasks' shares by
    the sizes that it measures: small dates are written together, while a date
    holding a large share of the rows is spread over many tasks.  A task's
    memory so stays the same however many rows there are, and ``rows`` are
    computed once.  A share that is cut spreads each of its dates over several
    tasks, which all write a file for it; with many shares, few dates are in one
    and only large ones are cut.
    """
    shares = max(DATE_SHARES, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return rows.select(*STAGING_COLUMNS).withColumn("reading_date", reading_date("date_time")).hint("rebalance", shares, "reading_date")


def _version_name() -> str:
    """A new folder name; later ones sort after earlier ones."""
    return f"v-{_dt.datetime.now(_dt.timezone.utc):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Staging and report tables under one root folder, registered in the session catalog."""

    def __init__(self, spark: SparkSession, root: str, staging_db: str = "staging",
                 report_db: str = "dev", history: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.staging_db = staging_db
        self.report_db = report_db
        self.history = history

    # ----- paths -------------------------------------------------------------------
    @property
    def staging_path(self) -> str:
        """Folder of the staging table: its newest complete replacement, if there is one."""
        return self.replacement or f"{self.root}/{self.staging_db}/{STAGING_TABLE}"

    @property
    def replacement(self) -> str | None:
        found = complete_folders(self.spark, f"{self.root}/{self.staging_db}", f"{STAGING_TABLE}-v-")
        return found[-1] if found else None

    def report_root(self, report: str) -> str:
        return f"{self.root}/{self.report_db}/{report}"

    # ----- creation ----------------------------------------------------------------
    def create_tables(self) -> None:
        """Create both namespaces and the three tables if missing.

        The session catalog may be in memory or show another root, so the
        tables are registered again (files stay as they are): staging at its
        folder and each report at its newest complete version, or as an empty
        table before the first refresh.
        """
        spark = self.spark
        for db in (self.staging_db, self.report_db):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{db}'")
        self._show_staging()
        for report in REPORTS:
            spark.sql(f"DROP TABLE IF EXISTS `{self.report_db}`.`{report}`")
            current = self.current_version(report)
            if current is not None:
                self._point_report(report, current)
            else:
                columns = self._report_columns(report)
                spark.sql(f"CREATE TABLE `{self.report_db}`.`{report}` ({columns}) USING parquet "
                          f"LOCATION '{self.report_root(report)}/none'")

    def _report_columns(self, report: str) -> str:
        """Columns of a report table, with the types that its rows get from staging."""
        from stratus.operators import reports

        build = {MONTHLY_PEAK_TABLE: reports.monthly_peak_report, DAILY_SUMMARY_TABLE: reports.daily_summary_report}[report]
        id_col, data_cols = REPORTS[report]
        staging = self.spark.createDataFrame([], T.StructType([T.StructField(n, t) for n, t in STAGING_FIELDS]))
        rows = audit_columns(build(staging).select(F.lit(1).cast("bigint").alias(id_col), *data_cols), "2000-01-01 00:00:00")
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)

    def _show_staging(self) -> None:
        """Register the staging table at its current folder."""
        cols = ", ".join(f"`{n}` {_ddl_type(n, t)}" for n, t in STAGING_FIELDS)
        self.spark.sql(f"DROP TABLE IF EXISTS `{self.staging_db}`.`{STAGING_TABLE}`")
        self.spark.sql(
            f"CREATE TABLE `{self.staging_db}`.`{STAGING_TABLE}` ({cols}, reading_date DATE) "
            f"USING parquet PARTITIONED BY (reading_date) LOCATION '{self.staging_path}'"
        )
        self._show_partitions()

    def _show_partitions(self) -> None:
        """Make all staged dates visible in the catalog table, if there is one at this root."""
        name = f"{self.staging_db}.{STAGING_TABLE}"
        if path_exists(self.spark, self.staging_path) and self.spark.catalog.tableExists(name):
            self.spark.sql(f"MSCK REPAIR TABLE {name}")

    # ----- staging -----------------------------------------------------------------
    def read_staging(self) -> DataFrame:
        """The staging table: attached history plus every append, by batch jobs and by the stream.

        Columns are the 28 staging columns plus the ``reading_date`` partition
        column, so filters on it prune partitions of the appended part.
        """
        own = self.read_appended()
        if self.history is None or self.replacement is not None:
            return own
        return self.history.select(*STAGING_COLUMNS).withColumn("reading_date", reading_date("date_time")).unionByName(own)

    def read_appended(self) -> DataFrame:
        """The staging table without attached history."""
        schema = T.StructType([T.StructField(n, t, True) for n, t in STAGING_FIELDS] + [T.StructField("reading_date", T.DateType(), True)])
        if path_exists(self.spark, self.staging_path):
            return self.spark.read.schema(schema).parquet(self.staging_path)
        return self.spark.createDataFrame([], schema)

    def append_staging(self, rows: DataFrame) -> None:
        """Append readings in one write job, partitioned by UTC reading date."""
        (
            _by_date(rows)
            .write.mode("append")
            .partitionBy("reading_date")
            .parquet(self.staging_path)
        )
        self._show_partitions()

    def replace_staging(self, rows: DataFrame, spread: bool = False) -> None:
        """Replace the whole staging table, attached history included, by ``rows``.

        Readers get the new folder once its write job has committed; after a
        failure they keep the old one.  Don't run it beside an ingest, whose
        appends it could miss.  ``spread`` tells that most rows of a date share
        a task already, which saves moving them again.
        """
        target = f"{self.root}/{self.staging_db}/{STAGING_TABLE}-{_version_name()}"
        dated = rows.select(*STAGING_COLUMNS).withColumn("reading_date", reading_date("date_time")) if spread else _by_date(rows)
        dated.write.partitionBy("reading_date").parquet(target)
        if self.spark.catalog.tableExists(f"{self.staging_db}.{STAGING_TABLE}"):
            self._show_staging()

    def import_history(self) -> None:
        """Copy the attached history into the staging table, once, ids unchanged."""
        if self.history is not None and self.replacement is None:
            self.replace_staging(self.read_staging())

    def partition_health(self) -> DataFrame:
        """Rows, files and bytes of each ``reading_date`` partition of the staging table.

        Attached history lies outside the partitions and is not counted until
        a replacement takes it in.
        """
        rows = self.spark.read.schema("weather_dtl_id BIGINT, reading_date DATE").parquet(self.staging_path)
        files = rows.groupBy("reading_date", "_metadata.file_path", "_metadata.file_size").count()
        return files.groupBy("reading_date").agg(
            F.sum("count").alias("row_count"), F.count("*").alias("file_count"), F.sum("file_size").alias("total_bytes"))

    # ----- reports -----------------------------------------------------------------
    def versions(self, report: str) -> list[str]:
        """Complete versions of a report, oldest first."""
        return complete_folders(self.spark, self.report_root(report), "v-")

    def current_version(self, report: str) -> str | None:
        v = self.versions(report)
        return v[-1] if v else None

    def _point_report(self, report: str, location: str) -> None:
        id_col, data_cols = REPORTS[report]
        table = f"`{self.report_db}`.`{report}`"
        exists = self.spark.catalog.tableExists(f"{self.report_db}.{report}")
        if exists:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(f"{self.report_db}.{report}")
        else:
            self.spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{location}'")

    def publish_report(self, report: str, rows: DataFrame, loaded_at, order_by: list[str] | None = None) -> str:
        """Replace a report atomically: ids restart at 1, active, one load time per write.

        Ids follow ``order_by`` (default: all data columns); rows that tie are
        identical, so which of them gets which id does not change the table.
        The rows are written to a new version folder; the table switches to it
        only after the write job has committed.
        """
        scratch = ScratchTables(self.spark)
        staged_rows = scratch(rows.select(*REPORTS[report][1]), f"{report}-rows")
        target = self._write_version(report, self._numbered(report, staged_rows, 1, loaded_at, order_by), staged_rows, loaded_at)
        scratch.cleanup()
        return target

    def update_report(self, report: str, rows: DataFrame, groups: DataFrame, group_columns: list, loaded_at) -> str:
        """Replace only the rows of some groups of a report, atomically; other rows keep their id and load time.

        ``rows`` are the new rows of all ``groups``; ``group_columns`` computes
        the columns of ``groups`` from a row of the report.  New rows get ids
        after the largest one, so ids stay distinct.
        """
        from stratus.operators.keys import in_groups, next_id

        id_col, data_cols = REPORTS[report]
        current = self.read_report(report)
        scratch = ScratchTables(self.spark)
        kept = in_groups(current.select("*", *group_columns), groups, "left_anti").select(*current.columns)
        new = scratch(rows.select(*data_cols), f"{report}-new-rows")
        new = self._numbered(report, new, next_id(current, id_col), loaded_at)
        whole = scratch(kept.unionByName(new), f"{report}-rows")
        target = self._write_version(report, whole, whole, loaded_at)
        scratch.cleanup()
        return target

    @staticmethod
    def _numbered(report: str, rows: DataFrame, start: int, loaded_at, order_by: list[str] | None = None) -> DataFrame:
        from stratus.operators.keys import assign_ids

        id_col, data_cols = REPORTS[report]
        ordered = rows.withColumn("_order", F.struct(*(order_by or data_cols)))
        return audit_columns(assign_ids(ordered, order=["_order"], start=start, id_col=id_col).select(id_col, *data_cols), loaded_at)

    def _write_version(self, report: str, finished: DataFrame, counted: DataFrame, loaded_at) -> str:
        """Write a complete version of a report and let readers get it."""
        version = _version_name()
        target = f"{self.report_root(report)}/{version}"
        # Recorded first: a version that is never completed is left out when the records are read.
        record = counted.agg(F.count("*").alias("row_count")).select(F.lit(report).alias("report"), F.lit(version).alias("folder"), "row_count")
        audit_columns(record, loaded_at).drop("is_active").write.mode("append").parquet(f"{self.root}/{VERSIONS_TABLE}")
        finished.write.mode("errorifexists").parquet(target)
        self._point_report(report, target)
        return target

    def version_history(self) -> DataFrame:
        """Every published version of each report: its number, rows, load time and whether readers get it now."""
        complete = [(report, path.rsplit("/", 1)[1], number, path == paths[-1])
                    for report in REPORTS for paths in [self.versions(report)] for number, path in enumerate(paths, 1)]
        known = self.spark.createDataFrame(complete, "report string, folder string, version int, is_current boolean")
        if not complete:
            return known.selectExpr("report", "version", "0L AS row_count", "CAST(NULL AS timestamp_ntz) AS created_at", "is_current")
        records = self.spark.read.parquet(f"{self.root}/{VERSIONS_TABLE}")
        return known.join(records, ["report", "folder"]).select("report", "version", "row_count", "created_at", "is_current")

    def read_report(self, report: str) -> DataFrame:
        current = self.current_version(report)
        if current is None:
            raise FileNotFoundError(f"report {report} has no complete version under {self.report_root(report)}")
        return self.spark.read.parquet(current)
