"""Streaming jobs that process all available data in an input table and then stop.

Rerunning a job with the same ``output_dir`` resumes it and processes any files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from beatcast.models.storage import has_model, load_model, save_model
from beatcast.plans.inputs import train_on_history
from beatcast.sources.tables import read_table
from beatcast.streaming.base import StreamJob
from beatcast.streaming.counts import DailyCounts, ForecastMonitor
from beatcast.streaming.dashboards import (
    DailyTrend,
    LatestReports,
    TopCategories,
    WeeklyMap,
)
from beatcast.streaming.ingest import CurrentReports, DeliveryArchive, PageIngest
from beatcast.streaming.source import stream_table
from beatcast.workspace import resolve_output_dir


def stream_page_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest portal responses as they arrive, keeping the latest row for each report."""
    return _run_stream_job(
        PageIngest(spark, resolve_output_dir(spark, output_dir, "pages")),
        data_dir,
        "portal_pages",
    )


def stream_delivery_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each delivery to an archive exactly once, deduplicating deliveries that the source resends."""
    return _run_stream_job(
        DeliveryArchive(spark, resolve_output_dir(spark, output_dir, "archive")),
        data_dir,
    )


def stream_report_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming report versions into a table of current reports seeded from the feed."""
    job = CurrentReports(spark, resolve_output_dir(spark, output_dir, "reports"))
    job.start_from(read_table(spark, data_dir, "incident_feed"))
    return _run_stream_job(job, data_dir)


def stream_daily_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts per district for reports that arrive far out of event-time order."""
    return _run_stream_job(
        DailyCounts(spark, resolve_output_dir(spark, output_dir, "counts")),
        data_dir,
        "incident_history",
    )


def stream_forecast_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare incoming daily counts with predictions from a model trained once, before the stream's first run."""
    job_dir = resolve_output_dir(spark, output_dir, "monitor")
    if not has_model(spark, f"{job_dir}/model"):
        save_model(train_on_history(spark, data_dir), f"{job_dir}/model")
    return _run_stream_job(
        ForecastMonitor(spark, job_dir, load_model(spark, f"{job_dir}/model")),
        data_dir,
        "incident_feed",
    )


def stream_daily_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the daily trend as late-arriving reports and revisions change earlier days."""
    return _run_stream_job(
        DailyTrend(spark, resolve_output_dir(spark, output_dir, "trend")), data_dir
    )


def stream_weekly_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each district's second-to-last weekly count as reports arrive or change district or week."""
    return _run_stream_job(
        WeeklyMap(spark, resolve_output_dir(spark, output_dir, "map")), data_dir
    )


def stream_top_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the ten most frequent categories as reports arrive or are reclassified."""
    return _run_stream_job(
        TopCategories(spark, resolve_output_dir(spark, output_dir, "categories")),
        data_dir,
    )


def stream_latest_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the five latest reports per district as new report versions arrive."""
    return _run_stream_job(
        LatestReports(spark, resolve_output_dir(spark, output_dir, "latest")), data_dir
    )


def _run_stream_job(
    job: StreamJob, data_dir: str, table: str = "feed_deliveries"
) -> DataFrame:
    return job.catch_up(
        stream_table(
            job.spark, data_dir, table, job.input_columns, f"{job.folder}/staged"
        )
    )
