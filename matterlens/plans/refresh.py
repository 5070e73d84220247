"""Jobs that store tables: load, clean, scheduled report refresh and the audit history.

Each job reads one extract folder, writes under ``out_dir`` (by default a
folder beside the session's shared checkpoints) and returns a DataFrame read
back from what it stored.  Every table is written with overwrite semantics, so
a job stopped half way and run again leaves the same tables as one clean run.
"""

from __future__ import annotations

import datetime as dt
import inspect
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from matterlens.config import AS_OF
from matterlens.operators import cleaning, dashboard, kpis, quality
from matterlens.plans import reports
from matterlens.plans.output import history_dir, output_dir
from matterlens.schema import TABLES
from matterlens.sources.extract import Extract, read_table, register_views, write_table


def load_extract(spark: SparkSession, source_dir: str, extract: Extract | None = None, out_dir: str | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """Read the nine raw tables under their fixed schemas and store them as typed Parquet tables.

    A missing, extra or mistyped column, or a CSV value that does not parse,
    fails the load and names the table.  Rows are stored as read.  Returns
    (table_name, row_count) counted on the stored tables.
    """
    target = output_dir(spark, out_dir, "load_extract", source_dir)
    counts = []
    for table in TABLES:
        df = extract.raw(table) if extract is not None and extract.fmt == fmt else read_table(spark, source_dir, table, fmt)
        write_table(df, f"{target}/{table}")
        stored = spark.read.parquet(f"{target}/{table}")
        counts.append(stored.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(table).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def clean_extract(spark: SparkSession, source_dir: str, extract: Extract | None = None, out_dir: str | None = None,
                  as_of: dt.date = AS_OF) -> DataFrame:
    """Store the cleaned clients, the cleaned matters and the cleaning report; return the stored matters."""
    x = extract if extract is not None else Extract(spark, source_dir, as_of=as_of)
    target = output_dir(spark, out_dir, "clean_extract", source_dir)
    write_table(x.clients, f"{target}/clients")
    write_table(cleaning.clean_matters(x.claimants, x.matters, as_of), f"{target}/matters")
    write_table(cleaning.cleaning_report(x.claimants, x.matters), f"{target}/cleaning_report")
    return spark.read.parquet(f"{target}/matters")


def quality_audit_snapshot(spark: SparkSession, source_dir: str, extract: Extract | None = None,
                           out_dir: str | None = None, snapshot_date: dt.date = AS_OF) -> DataFrame:
    """Store the six dashboard issue counts under ``snapshot_date``, keeping other dates; return this date's rows.

    The history is partitioned by snapshot date and written with dynamic
    partition overwrite, so a rerun replaces only its own date.  By default the
    dated extracts of one parent folder share a history.
    """
    x = extract if extract is not None else Extract(spark, source_dir)
    target = history_dir(spark, out_dir, "quality_audit_snapshot", source_dir)
    rows = quality.issue_rows(x.claimants, x.matters).select(
        F.lit(snapshot_date).alias("snapshot_date"), "issue", "severity", "n")
    write_table(rows, target, partition_by=["snapshot_date"])
    stored = spark.read.parquet(target)
    return stored.where(F.col("snapshot_date") == F.lit(snapshot_date)).select(
        F.col("snapshot_date").cast("date"), "issue", "severity", F.col("n").cast("bigint")).orderBy("issue")


def issue_trend(spark: SparkSession, source_dir: str, extract: Extract | None = None, out_dir: str | None = None,
                snapshot_date: dt.date = AS_OF) -> DataFrame:
    """Issue counts across every stored audit snapshot, with the change since the previous snapshot.

    Stores this extract's snapshot first (replacing only its date), then reads
    the whole history.  The window runs per issue over snapshot dates, so each
    task holds one issue's history.
    """
    quality_audit_snapshot(spark, source_dir, extract, out_dir, snapshot_date)
    history = spark.read.parquet(history_dir(spark, out_dir, "quality_audit_snapshot", source_dir)).select(
        F.col("snapshot_date").cast("date"), "issue", "severity", F.col("n").cast("bigint"))
    prev = F.lag("n").over(Window.partitionBy("issue").orderBy("snapshot_date"))
    return history.select("snapshot_date", "issue", "severity", "n", prev.alias("previous_n")).withColumn(
        "change", F.col("n") - F.col("previous_n")).orderBy("snapshot_date", "issue")


def _refreshed_reports() -> dict[str, Callable[..., DataFrame]]:
    """Every KPI, dashboard, audit, profile and pipeline report; trained and forecast jobs are left out."""
    names = [
        "workup_funnel", "completion_by_type", "settlement_rate", "cycle_time", "manager_productivity",
        "manager_backlog", "sla_compliance", "inactive_cases", "monthly_intake_trend", "executive_scorecard",
        "case_mix", "expected_case_value", "funnel_counts", "referral_conversion", "manager_scorecard",
        "team_activity_trend", "case_quality_by_type", "settlement_vs_quality", "monthly_workup_volume",
        "capacity_gap", "stage_bottleneck", "records_aging",
        "duplicate_clients", "duplicate_summary", "missing_documents_worklist", "document_completeness",
        "negative_settlements", "negative_stage_days", "status_amount_mismatch", "closed_before_opened",
        "client_null_audit", "orphan_check", "quality_scorecard", "integrity_scorecard", "issue_summary",
        "null_rate_alerts", "reconcile_case_rollups", "reconcile_settlements", "duplicate_client_rate",
        "portfolio_profile", "monthly_counts", "completion_vs_firm_average", "cycle_time_histogram",
        "manager_completion", "open_stage_profile", "status_distribution", "slice_cases", "settlement_trend_line",
        "inactive_case_rate", "inactivity_by_stage", "missing_document_rate", "expected_case_value_total",
        "funnel_summary", "stage_sla_status", "capacity_summary", "open_case_worklist", "quality_settlement_lift",
        "collapse_small_segments", "settlement_economics", "monthly_settlement_trend", "workup_cycle_time",
        "records_followup_queue", "slowest_providers", "mix_adjusted_completion",
    ]
    return {n: getattr(reports, n) for n in names}


def _common_raw_steps(x: Extract) -> list[DataFrame]:
    """Steps over raw tables that cleaning and the audits take more than once."""
    return [
        cleaning.client_crosswalk(x.claimants),
        cleaning.surviving_clients(x.claimants),
        quality.issue_counts(x.claimants, x.matters),
        quality.orphan_rows(x.matters, "client_id", x.claimants, "client_id"),
        quality.activities_per_case(x.activities),
        quality.documents_per_case(x.case_documents),
        kpis.manager_activity(x.activities),
    ]


def _common_cleaned_steps(x: Extract) -> list[DataFrame]:
    """Counts and joins over cleaned tables that at least two reports start from."""
    return [
        kpis.manager_load(x.clean_matters),
        kpis.stage_counts(x.clean_matters),
        kpis.completion_counts(x.clean_matters),
        dashboard.expected_case_value_parts(x.clean_matters),
        dashboard.monthly_workup_volume(x.clean_matters),
        dashboard.settlement_vs_quality(x.clean_matters, x.settlements),
    ]


@contextmanager
def _taken_once(spark: SparkSession, steps: list[DataFrame], pool: ThreadPoolExecutor) -> Iterator[None]:
    """Keep the results of ``steps`` on the executors' disks; Spark reads them wherever a plan holds the same step."""
    few_partitions = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"  # else a few rows take every shuffle partition
    before = spark.conf.get(few_partitions)
    new = [step for step in steps if step.storageLevel == StorageLevel.NONE]
    try:
        spark.conf.set(few_partitions, True)
        try:
            for step in new:
                step.persist(StorageLevel.DISK_ONLY)
        finally:
            spark.conf.set(few_partitions, before)
        list(pool.map(DataFrame.count, new))
        yield
    finally:
        for step in new:
            step.unpersist()


def refresh_reports(spark: SparkSession, source_dir: str, extract: Extract | None = None, out_dir: str | None = None,
                    as_of: dt.date = AS_OF, view_prefix: str = "", parallel_jobs: int = 4) -> DataFrame:
    """Clean, then compute, store and expose every report for one ``as_of``.

    Cleaning runs first and its stored tables feed every report that reads
    cleaned data, so the refresh shares one cleaning and each report's plan
    starts from stored tables.  Audits read the raw tables.  Steps that several
    reports have in common are taken once.  Each report is written to
    ``<out>/<report>`` and registered as a temporary view of that name.  Reports are small jobs, so up to ``parallel_jobs`` of them are
    submitted at once and Spark schedules their tasks side by side.  Returns
    (report_name, row_count) per written report, counted while it is written.
    """
    target = output_dir(spark, out_dir, "refresh_reports", source_dir)
    x = extract if extract is not None else Extract(spark, source_dir, as_of=as_of)
    jobs = _refreshed_reports()

    def run(name: str) -> tuple[DataFrame, int]:
        job = jobs[name]
        takes_as_of = "as_of" in inspect.signature(job).parameters
        report = job(spark, source_dir, x, as_of=as_of) if takes_as_of else job(spark, source_dir, x)
        written = Observation()
        write_table(report.observe(written, F.count(F.lit(1)).alias("row_count")), f"{target}/{name}")
        return spark.read.schema(report.schema).parquet(f"{target}/{name}"), written.get["row_count"]

    for table in TABLES:
        x.raw(table)
    with ThreadPoolExecutor(max_workers=max(parallel_jobs, 1)) as pool, _taken_once(spark, _common_raw_steps(x), pool):
        clean_extract(spark, source_dir, x, f"{target}/_cleaned", as_of)
        x.use_cleaned(spark.read.parquet(f"{target}/_cleaned/matters"), spark.read.parquet(f"{target}/_cleaned/clients"))
        with _taken_once(spark, _common_cleaned_steps(x), pool):
            stored = dict(zip(jobs, pool.map(run, jobs)))
    register_views({name: report for name, (report, _) in stored.items()}, view_prefix)
    return spark.createDataFrame([(name, rows) for name, (_, rows) in stored.items()], "report_name string, row_count bigint")


# Reference SQL over the raw tables as views: the load's row counts and the
# snapshot rows for the default snapshot date.
LOAD_EXTRACT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in TABLES)

QUALITY_AUDIT_SNAPSHOT_SQL = f"""WITH {quality.ISSUE_COUNTS_SQL}
{" UNION ALL ".join(f"SELECT DATE '{AS_OF.isoformat()}' AS snapshot_date, '{issue}' AS issue, '{sev}' AS severity, "
                    f"CAST({issue} AS BIGINT) AS n FROM ic" for issue, sev in quality.ISSUES)}"""
