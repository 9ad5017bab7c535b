"""One job per published table, each reading the landed tables of a folder.

Every function takes a session and the folder holding the landed tables
(``notifications``, ``region_members``, ``extract_lines``, ``archives``)
and returns the job's result.  Most results are lazy; a job that publishes its
table does so first, under the shared folder, and returns the published rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentinela.operators import approx, audit, delay, linkage, nowcast, quality, region, reports, standard
from sentinela.plans import endtoend, publishing, run
from sentinela.session import run_dir
from sentinela.sources import archives, lines, versions
from sentinela.sources.tables import (
    read_archives,
    read_extract_lines,
    read_notifications,
    read_region_members,
    read_table,
)
from sentinela.streaming import jobs as streams


def _nm(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_notifications(spark, folder), read_region_members(spark, folder)


# Repeated notifications ---------------------------------------------------

def probable_repeat_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of different notifications that probably report one case, for review before counting."""
    return linkage.probable_repeats(read_notifications(spark, folder))


# Selection of the region --------------------------------------------------

def regional_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Notifications reported in or resident in a member, enriched and published as one CSV; exact membership."""
    return publishing.publish_slice(region.regional_slice(*_nm(spark, folder)), run_dir(spark, "regional_slice"))


def regional_slice_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """The regional slice under lenient membership (stripped codes, first six characters)."""
    return region.regional_slice_lenient(*_nm(spark, folder))


def membership_rule_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Codes that lenient membership accepts and exact membership rejects, per file and role."""
    return audit.membership_rule_diff(*_nm(spark, folder))


def region_dimension_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Problems of the region dimension; none for a clean one."""
    return audit.region_dimension_audit(read_region_members(spark, folder))


def silent_members(spark: SparkSession, folder: str) -> DataFrame:
    """Members whose code appears in neither role of any notification."""
    return audit.silent_members(*_nm(spark, folder))


def codes_present(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct codes of both roles among slice rows, with membership."""
    return audit.codes_present(*_nm(spark, folder))


def file_modal_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per file with slice rows: their count and most frequent notification year."""
    return audit.file_modal_year(*_nm(spark, folder))


def year_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: slice rows whose onset year differs from the file's modal notification year."""
    return audit.year_mismatch(*_nm(spark, folder))


def file_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """National and regional rows of every source file."""
    return audit.file_funnel(*_nm(spark, folder))


def cases_by_epi_year(spark: SparkSession, folder: str) -> DataFrame:
    """Slice rows per epidemiological year of onset."""
    return audit.cases_by_epi_year(*_nm(spark, folder))


def slice_size(spark: SparkSession, folder: str) -> DataFrame:
    """Size of the combined slice and whether a run may write it."""
    return audit.slice_size(*_nm(spark, folder))


def region_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """National rows, regional rows and their share per notification year."""
    return audit.region_share_by_year(*_nm(spark, folder))


# Delay curve ---------------------------------------------------------------

def national_delay_curve(spark: SparkSession, folder: str) -> DataFrame:
    """The national reporting-delay curve F(d), d = 0..200, published as one CSV."""
    return publishing.publish_curve(delay.national_delay_curve(read_notifications(spark, folder)), run_dir(spark, "delay_curve"))


def delay_curve_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The curve as it could have been computed on 2025-12-31."""
    return delay.delay_curve_as_of(read_notifications(spark, folder))


def delay_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Mature national cases per exact delay in days."""
    return delay.delay_histogram(read_notifications(spark, folder))


def cohort_size(spark: SparkSession, folder: str) -> DataFrame:
    """Rows surviving each cohort filter and whether the cohort is usable."""
    return delay.cohort_size(read_notifications(spark, folder))


def snapshot_date(spark: SparkSession, folder: str) -> DataFrame:
    """The latest valid entry date over all national rows."""
    return delay.snapshot_date(read_notifications(spark, folder))


def delay_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    """100 x F(d) at 7, 14, 21, 28 and 42 days."""
    return delay.delay_checkpoints(delay.national_delay_curve(read_notifications(spark, folder)))


def delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 95th percentile and mean delay of the mature cohort."""
    return delay.delay_quantiles(read_notifications(spark, folder))


def delay_curve_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """One delay curve per notifying state."""
    return delay.delay_curve_by_state(read_notifications(spark, folder))


def delay_curve_by_epi_year(spark: SparkSession, folder: str) -> DataFrame:
    """One delay curve per epidemiological onset year."""
    return delay.delay_curve_by_epi_year(read_notifications(spark, folder))


def truncation_corrected_curve(spark: SparkSession, folder: str) -> DataFrame:
    """The national delay curve, plain and corrected for cases too young to show their longest delays."""
    return delay.truncation_corrected_curve(read_notifications(spark, folder))


def standard_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Every notification typed and checked, published to the shared folder with a report of failed checks."""
    return standard.publish_standard_notifications(
        read_notifications(spark, folder), f"{run_dir(spark, 'standard_notifications')}/outputs")


def delay_outliers_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: rows with incomplete, negative, over-cap and usable delays."""
    return delay.delay_outliers_report(read_notifications(spark, folder))


def approx_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based delay percentiles of the mature cohort."""
    return approx.approx_delay_quantiles(read_notifications(spark, folder))


def approx_distinct_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct residence codes per file."""
    return approx.approx_distinct_codes(read_notifications(spark, folder))


def approx_top_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    """Notifying codes holding at least 1% of national rows."""
    return approx.approx_top_municipalities(read_notifications(spark, folder))


# Situation reports -----------------------------------------------------------

def weekly_counts_by_residence(spark: SparkSession, folder: str) -> DataFrame:
    """Slice rows per member of residence and epidemiological week."""
    return reports.weekly_counts_by_residence(*_nm(spark, folder))


def weekly_counts_by_notifier(spark: SparkSession, folder: str) -> DataFrame:
    """Slice rows per notifying member and epidemiological week."""
    return reports.weekly_counts_by_notifier(*_nm(spark, folder))


def incidence_per_100k(spark: SparkSession, folder: str) -> DataFrame:
    """Cases per 100,000 residents per member and epidemiological year."""
    return reports.incidence_per_100k(*_nm(spark, folder))


def nowcast_daily_onsets(spark: SparkSession, folder: str) -> DataFrame:
    """Recent regional counts per onset day, corrected by the national curve."""
    return reports.nowcast_daily_onsets(*_nm(spark, folder))


def nowcast_weekly_region(spark: SparkSession, folder: str) -> DataFrame:
    """Regional counts per onset week, each case weighted by 1 / F(age)."""
    return reports.nowcast_weekly_region(*_nm(spark, folder))


def nowcast_weekly_interval(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly regional nowcast with its errors and a 95% range."""
    return nowcast.nowcast_weekly_interval(*_nm(spark, folder))


def nowcast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """What the nowcast would have said at past month ends, beside the cases finally entered."""
    return nowcast.nowcast_backtest(*_nm(spark, folder))


def nowcast_weekly_by_residence(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly nowcast per member of residence."""
    return reports.nowcast_weekly_by_residence(*_nm(spark, folder))


def reporting_triangle(spark: SparkSession, folder: str) -> DataFrame:
    """Slice rows per onset week and whole weeks of entry delay."""
    return reports.reporting_triangle(*_nm(spark, folder))


def residence_notifier_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Cases notified away from home, per notifier and residence code pair."""
    return reports.residence_notifier_flows(*_nm(spark, folder))


def classification_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Slice rows per epidemiological year and final classification."""
    return reports.classification_breakdown(*_nm(spark, folder))


def symptom_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Share answering yes for each symptom, per epidemiological year."""
    return reports.symptom_prevalence(*_nm(spark, folder))


def comorbidity_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Share answering yes for each comorbidity, per epidemiological year."""
    return reports.comorbidity_prevalence(*_nm(spark, folder))


def lab_result_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Slice rows per laboratory test and recorded result."""
    return reports.lab_result_summary(*_nm(spark, folder))


def epi_year_reassignment(spark: SparkSession, folder: str) -> DataFrame:
    """Slice rows per notification year and epidemiological year."""
    return reports.epi_year_reassignment(*_nm(spark, folder))


def member_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per member and year: cases notified there, resident there, and both."""
    return reports.member_activity(*_nm(spark, folder))


def outcome_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Per epidemiological year: cases, confirmed, discarded, hospitalised, deaths."""
    return reports.outcome_breakdown(*_nm(spark, folder))


def age_sex_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Slice rows per epidemiological year, sex and ten-year age band."""
    return reports.age_sex_profile(*_nm(spark, folder))


def endemic_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly regional cases against the quartiles of the same week in earlier years."""
    return reports.endemic_channel(*_nm(spark, folder))


# National data quality --------------------------------------------------------

def null_token_census(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and column: how each spelling of a missing value occurs."""
    return quality.null_token_census(read_notifications(spark, folder))


def date_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and date column: missing, unparseable and valid dates."""
    return quality.date_quality_report(read_notifications(spark, folder))


def column_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and column: rows with a value and their share."""
    return quality.column_completeness(read_notifications(spark, folder))


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: rows, distinct rows and repeats."""
    return quality.duplicate_rows_report(read_notifications(spark, folder))


def code_format_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and role: municipality codes by format."""
    return quality.code_format_audit(read_notifications(spark, folder))


def epi_week_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: onset-week texts by validity class."""
    return quality.epi_week_validity(read_notifications(spark, folder))


def onset_week_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: whether the onset week text agrees with the onset date."""
    return quality.onset_week_consistency(read_notifications(spark, folder))


def national_counts_by_state_year(spark: SparkSession, folder: str) -> DataFrame:
    """National rows per notifying state and notification year."""
    return quality.national_counts_by_state_year(read_notifications(spark, folder))


def top_notifying_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    """The ten notifying codes with most rows in each notification year."""
    return quality.top_notifying_municipalities(read_notifications(spark, folder))


def file_snapshot_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: first and last onset, last entry, rows with an entry date."""
    return quality.file_snapshot_dates(read_notifications(spark, folder))


# Raw CSV lines -----------------------------------------------------------------

def file_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly files per delivery folder with their line counts."""
    return lines.file_discovery(read_extract_lines(spark, folder))


def layout_check(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly files lacking a required column."""
    return lines.layout_check(read_extract_lines(spark, folder))


def missing_columns_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per yearly file: absent source columns and unknown header names."""
    return lines.missing_columns_report(read_extract_lines(spark, folder))


def missing_years(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery folder: expected years without their yearly file."""
    return lines.missing_years(read_extract_lines(spark, folder))


def header_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per yearly file: each header position and name."""
    return lines.header_inventory(read_extract_lines(spark, folder))


def malformed_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per yearly file: data lines with fewer or more fields than the header."""
    return lines.malformed_line_report(read_extract_lines(spark, folder))


def extract_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Rows landed from the raw lines of every yearly file, published with the lines and files left out."""
    return publishing.publish_landing(read_extract_lines(spark, folder), run_dir(spark, "extract_landing"))


def extract_regional_slice(spark: SparkSession, folder: str) -> DataFrame:
    """The regional slice over rows landed from raw lines, published as one CSV."""
    sliced = endtoend.extract_regional_slice(read_extract_lines(spark, folder), read_region_members(spark, folder))
    return publishing.publish_slice(sliced, run_dir(spark, "extract_regional_slice"))


def extract_delay_curve(spark: SparkSession, folder: str) -> DataFrame:
    """The national curve over rows landed from raw lines, published as one CSV."""
    return publishing.publish_curve(endtoend.extract_delay_curve(read_extract_lines(spark, folder)), run_dir(spark, "extract_delay_curve"))


def extract_file_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per yearly raw file: landed and regional rows."""
    return endtoend.extract_file_funnel(read_extract_lines(spark, folder), read_region_members(spark, folder))


# ZIP deliveries ----------------------------------------------------------------

def archive_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every ZIP delivery and its single CSV member."""
    return archives.archive_audit(read_archives(spark, folder)).select(
        "path", "status", "n_csv", "member", "csv_bytes", "year")


def archive_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Rows unpacked from every valid ZIP delivery, once the status of all is on record."""
    return publishing.extract_recorded(read_archives(spark, folder), run_dir(spark, "archive_extract"))


def latest_delivery_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The national table from each year's latest valid delivery, published as a whole."""
    return publishing.merge_deliveries(read_archives(spark, folder), run_dir(spark, "latest_delivery_merge"))


def delivery_status_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: deliveries, valid ones, the current one and the latest status."""
    return archives.delivery_status_by_year(read_archives(spark, folder))


def delivery_version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Rows added and removed between consecutive valid deliveries of a year."""
    return archives.delivery_version_diff(read_archives(spark, folder))


def delivery_regional_slice(spark: SparkSession, folder: str) -> DataFrame:
    """The regional slice over each year's current delivery, published as one CSV beside the merged national table."""
    out_dir = run_dir(spark, "delivery_regional_slice")
    landed = publishing.merge_deliveries(read_archives(spark, folder), out_dir)
    return publishing.publish_slice(region.regional_slice(landed, read_region_members(spark, folder)), f"{out_dir}/regional_slice")


def delivery_delay_curve(spark: SparkSession, folder: str) -> DataFrame:
    """The national curve over each year's current delivery, published as one CSV beside the merged national table."""
    out_dir = run_dir(spark, "delivery_delay_curve")
    landed = publishing.merge_deliveries(read_archives(spark, folder), out_dir)
    return publishing.publish_curve(delay.national_delay_curve(landed), f"{out_dir}/delay_curve")


# Whole run ------------------------------------------------------------------------

def surveillance_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole run, writing its two CSV outputs to a fresh folder under the shared folder."""
    return run.surveillance_run(*_nm(spark, folder), out_dir=run_dir(spark, "surveillance_run"))


def extract_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole run from raw yearly files, published to the shared folder; what became of each file."""
    return endtoend.extract_run(read_extract_lines(spark, folder), read_region_members(spark, folder),
                                f"{run_dir(spark, 'extract_run')}/outputs")


def delivery_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole run from ZIP deliveries, published to the shared folder; what became of each archive."""
    return endtoend.delivery_run(read_archives(spark, folder), read_region_members(spark, folder),
                                 f"{run_dir(spark, 'delivery_run')}/outputs")


def replaceable_delay_curve(spark: SparkSession, folder: str) -> DataFrame:
    """The national delay curve after every valid ZIP delivery."""
    return endtoend.replaceable_delay_curve(read_archives(spark, folder), run_dir(spark, "replaceable_delay_curve"))


# Streams ------------------------------------------------------------------------

def _stream_of(spark: SparkSession, folder: str, name: str, files_per_batch: int = 200) -> DataFrame:
    """The table ``name`` of ``folder``, one file or a folder of part files, read as a stream of its files.

    The path is given as a pattern that only the table matches: a stream
    takes a single file in that form only.
    """
    schema = read_table(spark, folder, name).schema
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{folder}/{name}.parque[t]"))


def streaming_regional_slice(spark: SparkSession, folder: str) -> DataFrame:
    """The regional slice kept by a stream over the notifications, read back from its table."""
    base = run_dir(spark, "streaming_regional_slice")
    query = streams.stream_regional_slice(
        _stream_of(spark, folder, "notifications"), read_region_members(spark, folder),
        f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{base}/table")


def streaming_weekly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly counts per member of residence kept by a stream, latest published version."""
    base = run_dir(spark, "streaming_weekly_counts")
    query = streams.stream_weekly_counts(
        _stream_of(spark, folder, "notifications"), read_region_members(spark, folder),
        f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return versions.read_latest(spark, f"{base}/table")


def incremental_delay_curve(spark: SparkSession, folder: str) -> DataFrame:
    """The national curve kept current by a stream, latest published version."""
    base = run_dir(spark, "incremental_delay_curve")
    query = streams.stream_delay_curve(
        _stream_of(spark, folder, "notifications"), f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return versions.read_latest(spark, f"{base}/table")


def archive_stream_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries landed by a stream; each year's latest valid delivery."""
    base = run_dir(spark, "archive_stream_landing")
    query = streams.stream_archive_landing(
        _stream_of(spark, folder, "archives"), f"{base}/table", f"{base}/log", f"{base}/checkpoint")
    query.awaitTermination()
    return streams.current_landed(spark, f"{base}/table", f"{base}/log")
