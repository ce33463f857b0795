"""Ready-made queries over a folder of input tables, one function per report or job.

Each function takes a session and the folder holding the input tables as Parquet
(``event_lines``, ``landed_files``, ``repo_daily_store``, ``user_daily_store``) and returns a
lazy DataFrame. ``event_lines`` holds the archive text lines with their file name and line
number; ``landed_files`` lists the landing folder (paths relative to the landing root, where
archives lie in ``raw/``); the two stores are daily tables published earlier.
``download_requests`` names months to fetch; ``published_files`` lists the publication folders, and
``delta_log_lines`` holds the text of the transaction logs in them.

Queries that publish tables write into a fresh folder under the session's checkpoint folder and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.schemas import NUMBERED_EVENT, RAW_EVENT, REPO_TABLE, USER_TABLE
from starling.functions.timeparts import event_epoch_micros
from starling.operators import activity as activity_ops
from starling.operators import daily as daily_ops
from starling.operators import delta_files as delta_ops
from starling.operators import events as event_ops
from starling.operators import history as history_ops
from starling.operators import inventory as inventory_ops
from starling.operators import landing as landing_ops
from starling.operators import names as name_ops
from starling.operators import overlap as overlap_ops
from starling.operators import progress as progress_ops
from starling.operators import quality as quality_ops
from starling.operators import reports as report_ops
from starling.operators import sketches as sketch_ops
from starling.plans import history as history_plan
from starling.plans import publish as publish_plan
from starling.plans.concurrent import run_concurrently
from starling.plans.workspace import fresh_folder, stored
from starling.sources.archives import select_archives
from starling.sources.daily_store import read_daily
from starling.sources.lines import decode_lines

LANDING_FOLDER = "raw"
REPORT_MONTH = "2024-01"
# Default report parameters of the catalog's queries; each query takes them as keyword arguments.
RANGE_FILTER_START, RANGE_FILTER_END = "2023-12-18", "2024-01-03"
PERIOD_START, PERIOD_END = "2024-01-01", "2024-01-31"
TOP_N = 20


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "event_lines")


def _events(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return event_ops.parse_lines(_lines(spark, tables_dir).select("file_name", "line"), "line", keep)


def _timed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed events with ``at``, the instant in microseconds, null when ``created_at`` is no full date-time."""
    return _events(spark, tables_dir, ("created_at",)).withColumn("at", event_epoch_micros("created_at")).drop("created_at")


def _repo_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "repo_daily_store")


def _user_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "user_daily_store")


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "landed_files")


# --- events and daily tables -------------------------------------------------------------


def parse_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events flattened from the archive lines."""
    return _events(spark, tables_dir)


def event_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events labelled star, fork, issue_opened, pr_opened or null."""
    return event_ops.classify_events(_events(spark, tables_dir))


def repo_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repository daily table rebuilt from all archive lines."""
    return daily_ops.repo_daily(_events(spark, tables_dir))


def user_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user daily table rebuilt from all archive lines."""
    return daily_ops.user_daily(_events(spark, tables_dir))


def invalid_event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine rejected lines beside the parsed events, and return the quarantine table.

    Each line is decoded once; only the decoded fields (not the raw text) are persisted for the
    two writes.
    """
    out = fresh_folder(spark, "quarantine")
    lines = _lines(spark, tables_dir).select("file_name", "line_no", "line")
    decoded = decode_lines(lines, "line", RAW_EVENT, flag_malformed=True).withColumn(
        "reason", event_ops.rejection_reason("line")
    )
    decoded = decoded.drop("line", "malformed").persist(StorageLevel.MEMORY_AND_DISK)
    rejected = decoded.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
    kept = event_ops.parse_events(decoded.where(F.col("reason").isNull()), ("file_name", "line_no"))
    try:
        rejected.write.mode("overwrite").parquet(f"{out}/rejected_lines")  # fills the cache for the other write
        kept.write.mode("overwrite").parquet(f"{out}/events")
    finally:
        decoded.unpersist()
    return spark.read.parquet(f"{out}/rejected_lines")


def repo_name_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories seen under more than one name, per name."""
    return quality_ops.repo_name_changes(_events(spark, tables_dir))


def user_login_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users seen under more than one login, per login."""
    return quality_ops.user_login_changes(_events(spark, tables_dir))


def repeated_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids delivered more than once."""
    return quality_ops.repeated_event_ids(_lines(spark, tables_dir))


def late_arrivals_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive file, events that arrived after their own hour."""
    return quality_ops.late_arrivals_by_file(_events(spark, tables_dir, ("file_name", "created_at")))


def hourly_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events per UTC hour."""
    return quality_ops.hourly_event_counts(_events(spark, tables_dir, ("created_at",)))


def event_type_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events per day and event type."""
    return quality_ops.event_type_daily_counts(_events(spark, tables_dir))


def archive_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive file: lines by outcome and the range of event dates."""
    return quality_ops.archive_file_profile(_lines(spark, tables_dir))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active users and repositories per day."""
    return quality_ops.daily_active_users(_events(spark, tables_dir))


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active users per day."""
    return sketch_ops.approx_daily_active_users(_events(spark, tables_dir))


def period_distinct_stargazers(
    spark: SparkSession, tables_dir: str, start: str = PERIOD_START, end: str = PERIOD_END
) -> DataFrame:
    """Distinct stargazers per repository over a period (January 2024 by default)."""
    return quality_ops.period_distinct_stargazers(_events(spark, tables_dir), start, end)


def approx_period_stargazers(
    spark: SparkSession, tables_dir: str, start: str = PERIOD_START, end: str = PERIOD_END
) -> DataFrame:
    """Estimated distinct stargazers per repository over a period (January 2024 by default)."""
    return sketch_ops.approx_period_stargazers(_events(spark, tables_dir), start, end)


def approx_top_starred_repos(
    spark: SparkSession, tables_dir: str, k: int = TOP_N, start: str = PERIOD_START, end: str = PERIOD_END
) -> DataFrame:
    """The k most starred repositories of a period, from bounded-memory summaries."""
    return sketch_ops.approx_top_starred_repos(_events(spark, tables_dir), k, start, end)


def stored_stargazer_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a mergeable summary of each repository's daily stargazers, and return the estimates it gives."""
    path = fresh_folder(spark, "stargazer-sketches")
    sketch_ops.daily_stargazer_sketches(_events(spark, tables_dir)).write.parquet(path)
    return sketch_ops.stargazers_to_date(spark.read.parquet(path))


def weekly_stargazer_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a summary of each repository's weekly stargazers; estimate from them who is new, stayed and left."""
    return sketch_ops.stargazer_turnover(stored(sketch_ops.weekly_stargazer_sketches(_events(spark, tables_dir)), "weekly-stargazers"))


def stargazer_overlap(spark: SparkSession, tables_dir: str, n: int = TOP_N, m: int = 10) -> DataFrame:
    """For the N most starred repositories (20 by default), the M others (10) that share most stargazers."""
    return overlap_ops.stargazer_overlap(stored(overlap_ops.stargazer_pairs(_events(spark, tables_dir)), "stargazers"), n, m)


def named_repo_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repository daily table, with missing repository names filled from the latest earlier event."""
    return daily_ops.repo_daily(name_ops.fill_repo_names(stored(_timed_events(spark, tables_dir), "timed-events")))


def user_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each user's events grouped into sessions that end with a gap (30 minutes by default)."""
    slots = stored(activity_ops.session_slots(_timed_events(spark, tables_dir), gap_minutes), "session-slots")
    return activity_ops.user_sessions(slots, gap_minutes)


def contributor_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository: stargazers, those who then forked it, and those who then opened a pull request."""
    steps = progress_ops.funnel_steps(event_ops.classify_events(_timed_events(spark, tables_dir)))
    return progress_ops.contributor_funnel(stored(steps, "funnel-steps"))


def issue_lifecycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When every issue and pull request opened, how long its first closing took, and whether it is open now."""
    raw = decode_lines(_lines(spark, tables_dir).select("line"), "line", NUMBERED_EVENT).withColumn("number", F.col("payload.number"))
    events = event_ops.parse_events(raw, ("created_at", "number")).withColumn("at", event_epoch_micros("created_at"))
    return progress_ops.issue_lifecycles(stored(progress_ops.item_moves(events), "item-moves"))


def archive_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field that archived events hold, per event type and JSON type, with the number of lines that have it."""
    return inventory_ops.field_inventory(_lines(spark, tables_dir))


# --- publishing ----------------------------------------------------------------------------


def csv_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the rebuilt repository table as CSV and read it back."""
    path = fresh_folder(spark, "csv-publish")
    publish_plan.write_csv(repo_daily(spark, tables_dir), path)
    return publish_plan.read_csv(spark, path, REPO_TABLE)


def parquet_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the rebuilt repository table as Parquet and read it back."""
    path = fresh_folder(spark, "parquet-publish")
    publish_plan.write_parquet(repo_daily(spark, tables_dir), path)
    return spark.read.parquet(path)


def delta_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the rebuilt repository table as a Delta table and read its latest version back."""
    path = fresh_folder(spark, "delta-publish")
    publish_plan.write_delta(repo_daily(spark, tables_dir), path)
    return spark.read.format("delta").load(path)


def partitioned_daily_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the rebuilt repository table one folder per date and read it back."""
    path = fresh_folder(spark, "partitioned-publish")
    publish_plan.write_partitioned(repo_daily(spark, tables_dir), path)
    return publish_plan.read_partitioned(spark, path, REPO_TABLE)


def multi_format_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the rebuilt user table as CSV and Parquet; return the Parquet copy."""
    root = fresh_folder(spark, "multi-format")
    written = publish_plan.publish(user_daily(spark, tables_dir), root, USER_TABLE, formats=["csv", "parquet"])
    return spark.read.parquet(written["parquet"])


# --- reports over the stored daily tables ---------------------------------------------------


def daily_table_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored repository daily table as published."""
    return read_daily(spark, f"{tables_dir.rstrip('/')}/repo_daily_store.parquet", "parquet", REPO_TABLE)


def date_range_filter(
    spark: SparkSession, tables_dir: str, start: str | None = RANGE_FILTER_START, end: str | None = RANGE_FILTER_END
) -> DataFrame:
    """Stored repository rows in an inclusive date range (2023-12-18 to 2024-01-03 by default)."""
    return report_ops.between_dates(_repo_store(spark, tables_dir), start, end)


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last date of the stored repository table."""
    return report_ops.date_bounds(_repo_store(spark, tables_dir))


def _repo_range(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    store = _repo_store(spark, tables_dir)
    return report_ops.report_range(store, store, start, end)


def _user_range(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return report_ops.report_range(_user_store(spark, tables_dir), _repo_store(spark, tables_dir), start, end)


def summary_totals(spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Total stars, forks, issues and PRs over a range (the stored range by default)."""
    return report_ops.summary_totals(_repo_range(spark, tables_dir, start, end))


def repo_period_totals(spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Each stored repository's metrics summed over a range (the stored range by default)."""
    return report_ops.repo_totals(_repo_range(spark, tables_dir, start, end))


def user_period_totals(spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Each stored user's metrics summed over a range, with the activity score."""
    return report_ops.user_totals(_user_range(spark, tables_dir, start, end))


def _top_repos(spark: SparkSession, tables_dir: str, metric: str, n: int, start, end) -> DataFrame:
    return report_ops.top_repos(report_ops.repo_totals(_repo_range(spark, tables_dir, start, end)), metric, n)


def top_repos_by_stars(spark: SparkSession, tables_dir: str, n: int = TOP_N, start=None, end=None) -> DataFrame:
    """The N repositories with the most stars (20 by default)."""
    return _top_repos(spark, tables_dir, "num_stars", n, start, end)


def top_repos_by_forks(spark: SparkSession, tables_dir: str, n: int = TOP_N, start=None, end=None) -> DataFrame:
    """The N repositories with the most forks (20 by default)."""
    return _top_repos(spark, tables_dir, "num_forks", n, start, end)


def top_repos_by_issues(spark: SparkSession, tables_dir: str, n: int = TOP_N, start=None, end=None) -> DataFrame:
    """The N repositories with the most opened issues (20 by default)."""
    return _top_repos(spark, tables_dir, "num_issues_created", n, start, end)


def top_repos_by_prs(spark: SparkSession, tables_dir: str, n: int = TOP_N, start=None, end=None) -> DataFrame:
    """The N repositories with the most opened pull requests (20 by default)."""
    return _top_repos(spark, tables_dir, "num_prs_created", n, start, end)


def top_users_by_activity(spark: SparkSession, tables_dir: str, n: int = TOP_N, start=None, end=None) -> DataFrame:
    """The N most active users (20 by default)."""
    return report_ops.top_users(report_ops.user_totals(_user_range(spark, tables_dir, start, end)), n)


def daily_trend(spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Daily sums of the four repository metrics over a range, in date order."""
    return report_ops.daily_trend(_repo_range(spark, tables_dir, start, end))


def weekly_repo_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored repository table rolled up to Monday-based weeks."""
    return report_ops.weekly_repo_totals(_repo_store(spark, tables_dir))


def weekly_user_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored user table rolled up to Monday-based weeks."""
    return report_ops.weekly_user_totals(_user_store(spark, tables_dir))


def weekly_trending_repos(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """Per stored week, the N repositories (20 by default) that gained most stars against the week before."""
    return report_ops.weekly_trending_repos(_repo_store(spark, tables_dir), n)


def weekly_user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users active again in later weeks, by the week in which they were first active."""
    return report_ops.weekly_user_retention(_user_store(spark, tables_dir))


def rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored date: users active on it, and within the 28 dates that end with it."""
    return activity_ops.rolling_active_users(_user_store(spark, tables_dir))


def user_activity_report(spark: SparkSession, tables_dir: str, n: int = TOP_N, start=None, end=None) -> DataFrame:
    """The N most active users (20 by default) under the headings shown to people."""
    top = top_users_by_activity(spark, tables_dir, n, start, end)
    return report_ops.with_labels(top.select("user_login", *list(report_ops.TOP_USER_LABELS)[1:]), report_ops.TOP_USER_LABELS)


def store_date_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days inside the stored table's span without rows."""
    return report_ops.store_date_gaps(_repo_store(spark, tables_dir))


def dashboard_report(
    spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None, n: int = TOP_N
) -> DataFrame:
    """The whole report page for a range (the stored range by default) and N (20 by default)."""
    return report_ops.dashboard_report(_repo_store(spark, tables_dir), _user_store(spark, tables_dir), start, end, n)


# --- landing folder checks -------------------------------------------------------------------


def archive_file_selection(spark: SparkSession, tables_dir: str, folder: str = LANDING_FOLDER) -> DataFrame:
    """The listed files a daily run reads."""
    return select_archives(_listing(spark, tables_dir), folder)


def hourly_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly files, with their URLs, of every month asked for in ``download_requests``."""
    return landing_ops.requested_hours(table(spark, tables_dir, "download_requests"))


def missing_hours(spark: SparkSession, tables_dir: str, month: str = REPORT_MONTH, folder: str = LANDING_FOLDER) -> DataFrame:
    """Hourly files of a month (January 2024 by default) that have not landed."""
    manifest = landing_ops.hourly_manifest(spark, month)
    return landing_ops.missing_hours(manifest, _listing(spark, tables_dir), folder)


def archive_coverage(spark: SparkSession, tables_dir: str, month: str = REPORT_MONTH, folder: str = LANDING_FOLDER) -> DataFrame:
    """How many of a month's hourly files have landed."""
    manifest = landing_ops.hourly_manifest(spark, month)
    return landing_ops.archive_coverage(manifest, _listing(spark, tables_dir), month, folder)


def landed_file_audit(spark: SparkSession, tables_dir: str, month: str = REPORT_MONTH, folder: str = LANDING_FOLDER) -> DataFrame:
    """Every listed file flagged: read by a run, hourly file of the month, empty."""
    manifest = landing_ops.hourly_manifest(spark, month)
    return landing_ops.landed_file_audit(_listing(spark, tables_dir), manifest, folder)


def file_arrival_lateness(spark: SparkSession, tables_dir: str, month: str = REPORT_MONTH, folder: str = LANDING_FOLDER) -> DataFrame:
    """When each expected hourly file of a month landed, and how late."""
    manifest = landing_ops.hourly_manifest(spark, month)
    return landing_ops.file_arrival_lateness(manifest, _listing(spark, tables_dir), folder)


def delta_copy_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data files of every published Delta table: live, damaged, missing, replaced or stray.

    Reads the listing ``published_files`` and the log text ``delta_log_lines``; needs no Delta connector.
    """
    return delta_ops.audit_delta_files(table(spark, tables_dir, "published_files"), table(spark, tables_dir, "delta_log_lines"))


# --- history -----------------------------------------------------------------------------


def _refresh(spark: SparkSession, store: DataFrame, rebuilt: DataFrame, table_name: str) -> DataFrame:
    """Publish the stored history, then replace the dates the rebuild covers.

    The rebuild from the archives is computed and cached while the stored history is written.
    """
    path = fresh_folder(spark, f"{table_name}-history")
    rebuilt = rebuilt.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        run_concurrently(lambda: history_plan.publish_history(store, path), rebuilt.count)
        history_plan.refresh_history(rebuilt, path)
    finally:
        rebuilt.unpersist()
    return history_plan.read_history(spark, path, table_name)


def history_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored repository history after replacing every date the archives rebuild."""
    return _refresh(spark, _repo_store(spark, tables_dir), repo_daily(spark, tables_dir), REPO_TABLE)


def user_history_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored user history after replacing every date the archives rebuild."""
    return _refresh(spark, _user_store(spark, tables_dir), user_daily(spark, tables_dir), USER_TABLE)


def complete_days_refresh(spark: SparkSession, tables_dir: str, folder: str = LANDING_FOLDER) -> DataFrame:
    """The stored repository history after replacing only dates whose 24 hourly archives have all landed.

    The user history is refreshed by the same rule, and the dates held back are listed beside both.
    """
    root = fresh_folder(spark, "complete-days")
    history_plan.publish_history(_repo_store(spark, tables_dir), f"{root}/{REPO_TABLE}")
    history_plan.publish_history(_user_store(spark, tables_dir), f"{root}/{USER_TABLE}")
    events = stored(_events(spark, tables_dir), "events")
    rebuilt = {REPO_TABLE: daily_ops.repo_daily(events), USER_TABLE: daily_ops.user_daily(events)}
    history_plan.refresh_complete_days(rebuilt, _listing(spark, tables_dir), root, folder)
    return history_plan.read_history(spark, f"{root}/{REPO_TABLE}", REPO_TABLE)


def refresh_and_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the repository history, then rank repositories by stars over Dec 2023 and Jan 2024."""
    merged = history_refresh_job(spark, tables_dir)
    ranged = report_ops.between_dates(merged, "2023-12-01", "2024-01-31")
    top = report_ops.top_repos(report_ops.repo_totals(ranged), "num_stars", TOP_N)
    return top.select("rank", "repo_id", "repo_name", "num_stars")


def store_vs_rebuild_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored against rebuilt repository sums, per date both cover."""
    return history_ops.store_vs_rebuild(_repo_store(spark, tables_dir), repo_daily(spark, tables_dir))
