"""Report jobs: each function reads one extract folder and returns its report.

Every function takes ``(spark, source_dir)``; ``extract`` lets a refresh share
one set of loaded and cleaned tables across reports, and ``as_of`` fixes the
snapshot date that ages are measured from.  Audits read the raw tables; all
other reports read the cleaned ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matterlens.config import AS_OF
from matterlens.operators import cleaning, dashboard, drift, forecast, history, kpis, matching, outcomes, outreach, pipeline, profiling, quality, smoothing, survival, workload
from matterlens.plans.output import checkpoint_dir, output_dir
from matterlens.sources.extract import write_table
from matterlens.sources.extract import Extract


def _x(spark: SparkSession, source_dir: str, extract: Extract | None, as_of: dt.date = AS_OF) -> Extract:
    return extract if extract is not None else Extract(spark, source_dir, as_of=as_of)


# ---------------------------------------------------------------- cleaning

def client_crosswalk(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Every client record mapped to the surviving record of the same person."""
    return cleaning.client_crosswalk(_x(spark, source_dir, extract).claimants)


def dedup_clients(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Cleaned client table: one row per person, missing referral filled."""
    return _x(spark, source_dir, extract).clients


def cleaning_report(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Counts of what cleaning found and changed."""
    x = _x(spark, source_dir, extract)
    return cleaning.cleaning_report(x.claimants, x.matters)


def clean_matters(spark: SparkSession, source_dir: str, extract: Extract | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """Cleaned matters: repointed, repaired, with derived case fields."""
    return _x(spark, source_dir, extract, as_of).clean_matters


# ---------------------------------------------------------------- KPIs

def workup_funnel(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Matters at or beyond each pipeline stage, as a share of intake and of the previous stage."""
    return kpis.workup_funnel(_x(spark, source_dir, extract).clean_matters)


def completion_by_type(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Workup completion rate per case type beside the unweighted mean of type rates."""
    return kpis.completion_by_type(_x(spark, source_dir, extract).clean_matters)


def settlement_rate(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Settlement rate among resolved matters with mean and total settlement value."""
    return kpis.settlement_rate(_x(spark, source_dir, extract).clean_matters)


def cycle_time(spark: SparkSession, source_dir: str, extract: Extract | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """Days to close and open-matter age per case type."""
    return kpis.cycle_time(_x(spark, source_dir, extract, as_of).clean_matters, as_of)


def manager_productivity(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Caseload, completion, activity volume and rank of every case manager."""
    x = _x(spark, source_dir, extract)
    return kpis.manager_productivity(x.case_managers, x.clean_matters, x.activities)


def manager_backlog(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Open backlog per case manager against monthly capacity."""
    x = _x(spark, source_dir, extract)
    return kpis.manager_backlog(x.case_managers, x.clean_matters)


def sla_compliance(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Share of open matters within the time target of their current stage."""
    return kpis.sla_compliance(_x(spark, source_dir, extract).clean_matters)


def inactive_cases(spark: SparkSession, source_dir: str, extract: Extract | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """Stalled open matters by manager, oldest first, with an inactivity bucket."""
    x = _x(spark, source_dir, extract, as_of)
    return kpis.inactive_cases(x.clean_matters, x.case_managers, as_of)


def monthly_intake_trend(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """New clients per month with month-over-month growth and a three-month moving average."""
    return kpis.monthly_intake_trend(_x(spark, source_dir, extract).clients)


# ---------------------------------------------------------------- dashboard

def executive_scorecard(spark: SparkSession, source_dir: str, extract: Extract | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """One-row executive summary of the pipeline."""
    return dashboard.executive_scorecard(_x(spark, source_dir, extract, as_of).clean_matters, as_of)


def case_mix(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Matter count and share of the book per case type."""
    return dashboard.case_mix(_x(spark, source_dir, extract).clean_matters)


def expected_case_value(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Expected settlement value of open matters per case type."""
    return dashboard.expected_case_value(_x(spark, source_dir, extract).clean_matters)


def funnel_counts(spark: SparkSession, source_dir: str, extract: Extract | None = None, keep_empty: bool = False) -> DataFrame:
    """Funnel counts with stage numbers for charting."""
    return kpis.funnel_counts(_x(spark, source_dir, extract).clean_matters, keep_empty)


def referral_conversion(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Workup completion by the client's referral source."""
    x = _x(spark, source_dir, extract)
    return dashboard.referral_conversion(x.clean_matters, x.clients)


def manager_scorecard(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Manager scorecard grouped by name, team and capacity."""
    x = _x(spark, source_dir, extract)
    return dashboard.manager_scorecard(x.case_managers, x.clean_matters)


def team_activity_trend(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Activity count and logged hours per team and month."""
    x = _x(spark, source_dir, extract)
    return dashboard.team_activity_trend(x.activities, x.case_managers)


def case_quality_by_type(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Case-file quality components per case type."""
    return dashboard.case_quality_by_type(_x(spark, source_dir, extract).clean_matters)


def settlement_vs_quality(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Settlement payments beside the quality attributes of their matter."""
    x = _x(spark, source_dir, extract)
    return dashboard.settlement_vs_quality(x.clean_matters, x.settlements)


def monthly_workup_volume(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Matters opened each month and how many of them completed workup."""
    return dashboard.monthly_workup_volume(_x(spark, source_dir, extract).clean_matters)


def capacity_gap(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """New clients each month against workups completed from that month's openings."""
    x = _x(spark, source_dir, extract)
    return dashboard.capacity_gap(x.clients, x.clean_matters)


def stage_bottleneck(spark: SparkSession, source_dir: str, extract: Extract | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """Open matters, mean days in stage and stalled count for every stage present."""
    return dashboard.stage_bottleneck(_x(spark, source_dir, extract, as_of).clean_matters, as_of)


def records_aging(spark: SparkSession, source_dir: str, extract: Extract | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """Medical-record requests still unanswered and how long they have waited."""
    return dashboard.records_aging(_x(spark, source_dir, extract, as_of).medical_records, as_of)


# ---------------------------------------------------------------- audits (raw tables)

def _tables(x: Extract) -> dict[str, DataFrame]:
    from matterlens.schema import TABLES

    return {t: x.raw(t) for t in TABLES}


def table_row_counts(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Row count of every raw table after a load."""
    return quality.table_row_counts(_tables(_x(spark, source_dir, extract)))


def validate_constraints(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Batch check of primary-key, not-null and foreign-key rules over the raw tables."""
    return quality.validate_constraints(_tables(_x(spark, source_dir, extract)))


def duplicate_clients(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Identity keys held by more than one raw client row, with the record to keep."""
    return quality.duplicate_clients(_x(spark, source_dir, extract).claimants)


def duplicate_summary(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Raw client rows, distinct identities and duplicate rows."""
    return quality.duplicate_summary(_x(spark, source_dir, extract).claimants)


def missing_documents_worklist(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Open matters with missing or pending documents, for follow-up."""
    x = _x(spark, source_dir, extract)
    return quality.missing_documents_worklist(x.matters, x.case_documents)


def document_completeness(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Share of requested documents received, per document type."""
    return quality.document_completeness(_x(spark, source_dir, extract).case_documents)


def negative_settlements(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Raw matters whose settlement amount is negative."""
    return quality.negative_settlements(_x(spark, source_dir, extract).matters)


def negative_stage_days(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Raw matters whose days in stage is negative."""
    return quality.negative_stage_days(_x(spark, source_dir, extract).matters)


def status_amount_mismatch(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Settled matters without an amount and amounts on matters not settled."""
    return quality.status_amount_mismatch(_x(spark, source_dir, extract).matters)


def closed_before_opened(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Raw matters closed before they were opened."""
    return quality.closed_before_opened(_x(spark, source_dir, extract).matters)


def client_null_audit(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """NULL counts on client contact and marketing fields."""
    return quality.client_null_audit(_x(spark, source_dir, extract).claimants)


def orphan_check(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Child rows whose parent key is missing."""
    x = _x(spark, source_dir, extract)
    return quality.orphan_check(x.claimants, x.matters, x.activities, x.settlements)


def quality_scorecard(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """One-row summary of the main raw data-quality counts."""
    x = _x(spark, source_dir, extract)
    return quality.quality_scorecard(x.claimants, x.matters)


def integrity_scorecard(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Dashboard integrity tile values from raw clients and matters."""
    x = _x(spark, source_dir, extract)
    return quality.integrity_scorecard(x.claimants, x.matters)


def issue_summary(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Six issue counts with severity and an overall data-quality score."""
    x = _x(spark, source_dir, extract)
    return quality.issue_summary(x.claimants, x.matters)


def null_rate_alerts(spark: SparkSession, source_dir: str, extract: Extract | None = None, table: str = "matters",
                     columns: tuple[str, ...] | None = None, threshold: int = 5) -> DataFrame:
    """Required columns of a raw table that are more than ``threshold`` percent NULL."""
    from matterlens.config import MATTERS_REQUIRED_COLUMNS

    cols = columns if columns is not None else MATTERS_REQUIRED_COLUMNS
    return quality.null_rate_alerts(_x(spark, source_dir, extract).raw(table), cols, threshold)


def reconcile_case_rollups(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Matters whose stored document count or last-activity date disagrees with the child tables."""
    x = _x(spark, source_dir, extract)
    return quality.reconcile_case_rollups(x.matters, x.case_documents, x.activities)


def reconcile_settlements(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Settlement rows or settled matters whose money does not add up."""
    x = _x(spark, source_dir, extract)
    return quality.reconcile_settlements(x.matters, x.settlements)


def duplicate_client_rate(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Share of raw client rows that are duplicates, overall and per intake month."""
    return quality.duplicate_client_rate(_x(spark, source_dir, extract).claimants)


# ---------------------------------------------------------------- profiles and chart datasets

def portfolio_profile(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """One-row profile of the cleaned portfolio."""
    x = _x(spark, source_dir, extract)
    return profiling.portfolio_profile(x.clean_matters, x.clients)


def monthly_counts(spark: SparkSession, source_dir: str, extract: Extract | None = None, table: str = "matters",
                   date_col: str = "date_opened", keys: tuple[str, ...] = ("case_type",)) -> DataFrame:
    """Dense monthly row counts per key of a cleaned table, empty months as zero."""
    x = _x(spark, source_dir, extract)
    df = {"matters": x.clean_matters, "claimants": x.clients}.get(table)
    if df is None:
        df = x.raw(table)
    return profiling.monthly_counts(df, date_col, keys)


def completion_vs_firm_average(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Completion rate per case type against the pooled firm rate."""
    return profiling.completion_vs_firm_average(_x(spark, source_dir, extract).clean_matters)


def cycle_time_histogram(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Forty-bin histogram of days to close, trimmed at the 99th percentile."""
    return profiling.cycle_time_histogram(_x(spark, source_dir, extract).clean_matters)


def manager_completion(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Completion per manager id as seen from the matters."""
    x = _x(spark, source_dir, extract)
    return profiling.manager_completion(x.clean_matters, x.case_managers)


def open_stage_profile(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Open matters and mean days in stage for the seven working stages."""
    return profiling.open_stage_profile(_x(spark, source_dir, extract).clean_matters)


def status_distribution(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Count and share of matters per case status."""
    return profiling.status_distribution(_x(spark, source_dir, extract).clean_matters)


# ---------------------------------------------------------------- pipeline metrics

def slice_cases(spark: SparkSession, source_dir: str, extract: Extract | None = None, **filters) -> DataFrame:
    """Cleaned matters filtered by the dashboard slicers (intake range, type, status, state, staff, stage)."""
    return pipeline.slice_cases(_x(spark, source_dir, extract).clean_matters, **filters)


def inactive_case_rate(spark: SparkSession, source_dir: str, extract: Extract | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """Share of open matters idle beyond 30, 60 and 90 days."""
    return pipeline.inactive_case_rate(_x(spark, source_dir, extract, as_of).clean_matters, as_of)


def inactivity_by_stage(spark: SparkSession, source_dir: str, extract: Extract | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """Open matters by stage and inactivity bucket, marking the stage with most stalled matters."""
    return pipeline.inactivity_by_stage(_x(spark, source_dir, extract, as_of).clean_matters, as_of)


def missing_document_rate(spark: SparkSession, source_dir: str, extract: Extract | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """Missing documents per open matter and the share of unresolved document requests."""
    x = _x(spark, source_dir, extract, as_of)
    return pipeline.missing_document_rate(x.clean_matters, x.case_documents, as_of)


def expected_case_value_total(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Firm-wide expected value of the open pipeline."""
    return pipeline.expected_case_value_total(_x(spark, source_dir, extract).clean_matters)


def funnel_summary(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Headline funnel figures: active workup, end-to-end conversion, largest drop and matters lost."""
    return pipeline.funnel_summary(_x(spark, source_dir, extract).clean_matters)


def stage_sla_status(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Per working stage: mean days in stage against target, and SLA compliance below 80%."""
    return pipeline.stage_sla_status(_x(spark, source_dir, extract).clean_matters)


def capacity_summary(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Firm-wide manager load: average open caseload and managers over capacity."""
    x = _x(spark, source_dir, extract)
    return pipeline.capacity_summary(x.case_managers, x.clean_matters)


def open_case_worklist(spark: SparkSession, source_dir: str, extract: Extract | None = None, as_of: dt.date = AS_OF,
                       stalled_only: bool = False) -> DataFrame:
    """One row per open matter with everything a case manager needs to act on it."""
    x = _x(spark, source_dir, extract, as_of)
    return pipeline.open_case_worklist(x.clean_matters, x.clients, x.case_managers, as_of, stalled_only)


def quality_settlement_lift(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """How much more high-quality case files settle for."""
    x = _x(spark, source_dir, extract)
    return pipeline.quality_settlement_lift(x.clean_matters, x.settlements)


def settlement_trend_line(spark: SparkSession, source_dir: str, extract: Extract | None = None, z: float = 1.96) -> DataFrame:
    """Least-squares line of settlement amount on communication count with a 95% band."""
    x = _x(spark, source_dir, extract)
    return pipeline.settlement_trend_line(dashboard.settlement_vs_quality(x.clean_matters, x.settlements), z)


def collapse_small_segments(spark: SparkSession, source_dir: str, extract: Extract | None = None,
                            column: str = "case_type", max_segments: int = 5, min_share: float = 3.0) -> DataFrame:
    """Fold small segments of a breakdown of cleaned matters into 'Other' for charting."""
    return pipeline.collapse_small_segments(_x(spark, source_dir, extract).clean_matters, column, max_segments, min_share)


def settlement_economics(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Where settlement money goes, by case type and firm-wide."""
    x = _x(spark, source_dir, extract)
    return pipeline.settlement_economics(x.clean_matters, x.settlements)


def monthly_settlement_trend(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Settled count and value per month with month-over-month growth."""
    return pipeline.monthly_settlement_trend(_x(spark, source_dir, extract).settlements)


def workup_cycle_time(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Days from opening to workup completion per case type, counting undated completions as censored."""
    return pipeline.workup_cycle_time(_x(spark, source_dir, extract).clean_matters)


def records_followup_queue(spark: SparkSession, source_dir: str, extract: Extract | None = None, as_of: dt.date = AS_OF,
                           min_days: int = 21) -> DataFrame:
    """Outstanding medical-record requests older than three weeks, with the responsible manager."""
    x = _x(spark, source_dir, extract, as_of)
    return pipeline.records_followup_queue(x.medical_records, x.clean_matters, as_of, min_days)


def slowest_providers(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """The ten providers that take longest to return medical records."""
    return pipeline.slowest_providers(_x(spark, source_dir, extract).medical_records)


def provider_turnaround_trend(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Records turnaround per provider and month of request, with the change in the median since the last month."""
    return outreach.provider_turnaround_trend(_x(spark, source_dir, extract).medical_records)


def call_activity_summary(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Calls, connect rate and talk time per case manager and month."""
    x = _x(spark, source_dir, extract)
    return outreach.call_activity_summary(x.call_logs, x.case_managers)


def mix_adjusted_completion(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Each manager's completion rate against the rate expected from their mix of case types."""
    return pipeline.mix_adjusted_completion(_x(spark, source_dir, extract).clean_matters)


# ---------------------------------------------------------------- demand forecast

def demand_history(spark: SparkSession, source_dir: str, extract: Extract | None = None, key: str = "case_type") -> DataFrame:
    """Trimmed monthly new-matter series: 'All' and one per value of ``key``.

    Cleaning never changes ``case_type`` or ``date_opened`` and keeps every
    matter once, so the series read two columns of the raw matters instead of
    the cleaned table.  The series (months × series rows) are checkpointed, so
    every fit and back-test reads them instead of rescanning the matters.
    """
    checkpoint_dir(spark)
    return forecast.demand_history(_x(spark, source_dir, extract).matters, key).checkpoint()


def fit_seasonal_ridge(spark: SparkSession, source_dir: str, extract: Extract | None = None,
                       key: str = "case_type", alpha: float = forecast.ALPHA) -> DataFrame:
    """Trend and month-of-year ridge coefficients for every monthly demand series."""
    return forecast.fit_seasonal_ridge(demand_history(spark, source_dir, extract, key), alpha).orderBy(
        "series", "month_of_year")


def forecast_backtest(spark: SparkSession, source_dir: str, extract: Extract | None = None,
                      key: str = "case_type", holdout: int = forecast.HOLDOUT) -> DataFrame:
    """Hold-out error of the seasonal ridge forecast for every demand series."""
    return forecast.forecast_backtest(demand_history(spark, source_dir, extract, key), holdout)


def demand_forecast(spark: SparkSession, source_dir: str, extract: Extract | None = None, key: str = "case_type",
                    horizon: int = forecast.HORIZON, out_dir: str | None = None) -> DataFrame:
    """Six-month new-matter forecast with an 80% band for the firm and each ``key`` value.

    Writes the forecast and the per-series back-test under ``out_dir`` (by
    default a folder beside the session's checkpoints), replacing earlier
    output, and returns the stored forecast.
    """
    history = demand_history(spark, source_dir, extract, key)
    backtest = forecast.forecast_backtest(history)
    target = output_dir(spark, out_dir, "demand_forecast", source_dir)
    write_table(backtest, f"{target}/forecast_backtest")
    stored_backtest = spark.read.parquet(f"{target}/forecast_backtest")
    write_table(forecast.forecast_demand(history, stored_backtest, horizon), f"{target}/demand_forecast")
    return spark.read.parquet(f"{target}/demand_forecast").orderBy("series", "month")


def forecast_summary(spark: SparkSession, source_dir: str, extract: Extract | None = None,
                     as_of: dt.date = AS_OF) -> DataFrame:
    """Headline demand figures: six-month forecast, back-test error and intake against completions."""
    x = _x(spark, source_dir, extract, as_of)
    history = demand_history(spark, source_dir, x)
    # One row per series, read by the band of the forecast and by the error figures: fit it once.
    backtest = forecast.forecast_backtest(history).checkpoint()
    unrounded = forecast.forecast_demand(history, backtest, digits=None)
    return forecast.forecast_summary(unrounded, backtest, x.clients, x.clean_matters, as_of)


def forecast_monitor(spark: SparkSession, source_dir: str, extract: Extract | None = None, key: str = "case_type") -> DataFrame:
    """The demand forecast replayed month by month, with the months that diverged and bands from past errors."""
    return forecast.forecast_monitor(demand_history(spark, source_dir, extract, key))


def surge_aware_forecast(spark: SparkSession, source_dir: str, extract: Extract | None = None, key: str = "case_type",
                         horizon: int = forecast.HORIZON, out_dir: str | None = None) -> DataFrame:
    """Monthly demand with one-off surges marked, and a forecast by exponential smoothing that they do not distort.

    Also stores its error over held-out months beside that of the ridge forecast (``backtest``).
    """
    series = demand_history(spark, source_dir, extract, key)
    target = output_dir(spark, out_dir, "surge_aware_forecast", source_dir)
    ridge = forecast.forecast_backtest(series).select("series", F.col("mae").alias("ridge_mae"))
    write_table(smoothing.smoothing_backtest(series).join(ridge, "series"), f"{target}/backtest")
    write_table(smoothing.surge_aware_forecast(series, horizon), f"{target}/forecast")
    return spark.read.parquet(f"{target}/forecast").orderBy("series", "month")


def staffing_forecast(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Staff hours that the forecast new matters of each case type will need, by month."""
    x = _x(spark, source_dir, extract)
    history = demand_history(spark, source_dir, x)
    predicted = forecast.forecast_demand(history, forecast.forecast_backtest(history), digits=None).where(
        (F.col("type") == "forecast") & (F.col("series") != forecast.ALL_SERIES))
    return workload.staffing_forecast(predicted, x.matters, x.activities)


# ---------------------------------------------------------------- caseload

def completion_curve(spark: SparkSession, source_dir: str, extract: Extract | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """Share of matters per case type that complete workup within any number of days."""
    return survival.completion_curve(_x(spark, source_dir, extract, as_of).clean_matters, as_of)


def intake_drift(spark: SparkSession, source_dir: str, extract: Extract | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """How the mix of new matters has moved away from the earlier book."""
    x = _x(spark, source_dir, extract, as_of)
    return drift.intake_drift(x.clean_matters, x.clients, as_of)


def records_followup_compliance(spark: SparkSession, source_dir: str, extract: Extract | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """Whether each overdue medical-records request got a follow-up within five business days."""
    x = _x(spark, source_dir, extract, as_of)
    return workload.records_followup_compliance(x.medical_records, x.matters, x.activities, as_of)


def client_match_review(spark: SparkSession, source_dir: str, extract: Extract | None = None) -> DataFrame:
    """Pairs of clients who are probably the same person, for a human to confirm."""
    return matching.client_match_review(_x(spark, source_dir, extract).clients)


def outcome_shares(spark: SparkSession, source_dir: str, extract: Extract | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """Share of matters per case type that have settled, been lost, been dropped or are still open, by days since opening."""
    return outcomes.outcome_shares(_x(spark, source_dir, extract, as_of).clean_matters, as_of)


def capacity_review(spark: SparkSession, source_dir: str, extract: Extract | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """Each case manager's stated capacity against the workups they completed in the last six full months."""
    x = _x(spark, source_dir, extract, as_of)
    return workload.capacity_review(x.case_managers, x.clean_matters, as_of)


def point_in_time_features(spark: SparkSession, source_dir: str, extract: Extract | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """What was known about every unfinished matter at each month end."""
    x = _x(spark, source_dir, extract, as_of)
    return history.point_in_time_features(x.clean_matters, x.activities, x.case_documents, x.medical_records, as_of)


# Reference SQL of the reports above, over the raw tables as views.
REFERENCE_SQL: dict[str, str] = {
    "client_crosswalk": cleaning.CLIENT_CROSSWALK_SQL,
    "dedup_clients": cleaning.DEDUP_CLIENTS_SQL,
    "cleaning_report": cleaning.CLEANING_REPORT_SQL,
    "clean_matters": cleaning.CLEAN_MATTERS_SQL,
    "workup_funnel": kpis.WORKUP_FUNNEL_SQL,
    "completion_by_type": kpis.COMPLETION_BY_TYPE_SQL,
    "settlement_rate": kpis.SETTLEMENT_RATE_SQL,
    "cycle_time": kpis.CYCLE_TIME_SQL,
    "manager_productivity": kpis.MANAGER_PRODUCTIVITY_SQL,
    "manager_backlog": kpis.MANAGER_BACKLOG_SQL,
    "sla_compliance": kpis.SLA_COMPLIANCE_SQL,
    "inactive_cases": kpis.INACTIVE_CASES_SQL,
    "monthly_intake_trend": kpis.MONTHLY_INTAKE_TREND_SQL,
    "executive_scorecard": dashboard.EXECUTIVE_SCORECARD_SQL,
    "case_mix": dashboard.CASE_MIX_SQL,
    "expected_case_value": dashboard.EXPECTED_CASE_VALUE_SQL,
    "funnel_counts": kpis.FUNNEL_COUNTS_SQL,
    "referral_conversion": dashboard.REFERRAL_CONVERSION_SQL,
    "manager_scorecard": dashboard.MANAGER_SCORECARD_SQL,
    "team_activity_trend": dashboard.TEAM_ACTIVITY_TREND_SQL,
    "case_quality_by_type": dashboard.CASE_QUALITY_BY_TYPE_SQL,
    "settlement_vs_quality": dashboard.SETTLEMENT_VS_QUALITY_SQL,
    "monthly_workup_volume": dashboard.MONTHLY_WORKUP_VOLUME_SQL,
    "capacity_gap": dashboard.CAPACITY_GAP_SQL,
    "stage_bottleneck": dashboard.STAGE_BOTTLENECK_SQL,
    "records_aging": dashboard.RECORDS_AGING_SQL,
    "table_row_counts": quality.TABLE_ROW_COUNTS_SQL,
    "validate_constraints": quality.VALIDATE_CONSTRAINTS_SQL,
    "duplicate_clients": quality.DUPLICATE_CLIENTS_SQL,
    "duplicate_summary": quality.DUPLICATE_SUMMARY_SQL,
    "missing_documents_worklist": quality.MISSING_DOCUMENTS_WORKLIST_SQL,
    "document_completeness": quality.DOCUMENT_COMPLETENESS_SQL,
    "negative_settlements": quality.NEGATIVE_SETTLEMENTS_SQL,
    "negative_stage_days": quality.NEGATIVE_STAGE_DAYS_SQL,
    "status_amount_mismatch": quality.STATUS_AMOUNT_MISMATCH_SQL,
    "closed_before_opened": quality.CLOSED_BEFORE_OPENED_SQL,
    "client_null_audit": quality.CLIENT_NULL_AUDIT_SQL,
    "orphan_check": quality.ORPHAN_CHECK_SQL,
    "quality_scorecard": quality.QUALITY_SCORECARD_SQL,
    "integrity_scorecard": quality.INTEGRITY_SCORECARD_SQL,
    "issue_summary": quality.ISSUE_SUMMARY_SQL,
    "null_rate_alerts": quality.NULL_RATE_ALERTS_SQL,
    "reconcile_case_rollups": quality.RECONCILE_CASE_ROLLUPS_SQL,
    "reconcile_settlements": quality.RECONCILE_SETTLEMENTS_SQL,
    "duplicate_client_rate": quality.DUPLICATE_CLIENT_RATE_SQL,
    "portfolio_profile": profiling.PORTFOLIO_PROFILE_SQL,
    "monthly_counts": profiling.MONTHLY_COUNTS_SQL,
    "completion_vs_firm_average": profiling.COMPLETION_VS_FIRM_AVERAGE_SQL,
    "cycle_time_histogram": profiling.CYCLE_TIME_HISTOGRAM_SQL,
    "manager_completion": profiling.MANAGER_COMPLETION_SQL,
    "open_stage_profile": profiling.OPEN_STAGE_PROFILE_SQL,
    "status_distribution": profiling.STATUS_DISTRIBUTION_SQL,
    "slice_cases": cleaning.CLEAN_MATTERS_SQL,
    "inactive_case_rate": pipeline.INACTIVE_CASE_RATE_SQL,
    "inactivity_by_stage": pipeline.INACTIVITY_BY_STAGE_SQL,
    "missing_document_rate": pipeline.MISSING_DOCUMENT_RATE_SQL,
    "expected_case_value_total": pipeline.EXPECTED_CASE_VALUE_TOTAL_SQL,
    "funnel_summary": pipeline.FUNNEL_SUMMARY_SQL,
    "stage_sla_status": pipeline.STAGE_SLA_STATUS_SQL,
    "capacity_summary": pipeline.CAPACITY_SUMMARY_SQL,
    "open_case_worklist": pipeline.OPEN_CASE_WORKLIST_SQL,
    "quality_settlement_lift": pipeline.QUALITY_SETTLEMENT_LIFT_SQL,
    "settlement_trend_line": pipeline.SETTLEMENT_TREND_LINE_SQL,
    "collapse_small_segments": pipeline.COLLAPSE_SMALL_SEGMENTS_SQL,
    "settlement_economics": pipeline.SETTLEMENT_ECONOMICS_SQL,
    "monthly_settlement_trend": pipeline.MONTHLY_SETTLEMENT_TREND_SQL,
    "workup_cycle_time": pipeline.WORKUP_CYCLE_TIME_SQL,
    "records_followup_queue": pipeline.RECORDS_FOLLOWUP_QUEUE_SQL,
    "slowest_providers": pipeline.SLOWEST_PROVIDERS_SQL,
    "provider_turnaround_trend": outreach.PROVIDER_TURNAROUND_TREND_SQL,
    "call_activity_summary": outreach.CALL_ACTIVITY_SUMMARY_SQL,
    "mix_adjusted_completion": pipeline.MIX_ADJUSTED_COMPLETION_SQL,
    "completion_curve": survival.COMPLETION_CURVE_SQL,
    "outcome_shares": outcomes.OUTCOME_SHARES_SQL,
    "capacity_review": workload.CAPACITY_REVIEW_SQL,
    "point_in_time_features": history.POINT_IN_TIME_FEATURES_SQL,
    "intake_drift": drift.INTAKE_DRIFT_SQL,
    "records_followup_compliance": workload.RECORDS_FOLLOWUP_COMPLIANCE_SQL,
}
