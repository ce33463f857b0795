"""Report queries over the stored daily tables.

Reports sum daily values: a user starring one repository on two days counts twice. The date
range is inclusive at both ends and, when not given, defaults to the first and last date of the
repository table. On that table itself the default keeps every dated row; on the user table the
bounds are computed inside the plan as scalar subqueries, so nothing passes through the driver.
Leaderboards leave out rows with a null id or name; totals and the trend keep them. Every leaderboard is an ``orderBy`` directly followed by ``limit``, which Spark
runs as a per-partition top-N (``TakeOrderedAndProject``) instead of a global sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.functions.schemas import REPO_METRICS, USER_METRICS

DateLike = str | dt.date | None


def _date_lit(value: DateLike) -> Column | None:
    if value is None:
        return None
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.lit(dt.date.fromisoformat(str(value)))


def date_bounds(repo_daily: DataFrame) -> DataFrame:
    """One row: the first and last date of the repository table, nulls included; null if empty."""
    return repo_daily.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def between_dates(daily: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Rows of a daily table with ``start <= date <= end``; a missing end leaves that side open.

    The comparison reaches the Parquet scan as a pushed filter, and as partition pruning when the
    table is stored one folder per date.
    """
    cond = F.lit(True)
    s, e = _date_lit(start), _date_lit(end)
    if s is not None:
        cond = cond & (F.col("date") >= s)
    if e is not None:
        cond = cond & (F.col("date") <= e)
    return daily.where(cond)


def report_range(daily: DataFrame, bounds_from: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Apply the report's date range to ``daily``.

    A missing end defaults to the corresponding bound of ``bounds_from`` (the repository table),
    evaluated lazily as a scalar subquery; when ``bounds_from`` is ``daily`` itself that bound
    excludes nothing but undated rows, so no subquery is planned.
    """
    s = _date_lit(start)
    e = _date_lit(end)
    date = F.col("date")
    if bounds_from is daily:
        # The table's own bounds keep every dated row: no subquery, no second scan.
        cond = date.isNotNull()
        if s is not None:
            cond = cond & (date >= s)
        if e is not None:
            cond = cond & (date <= e)
        return daily.where(cond)
    if s is None:
        s = bounds_from.select(F.min("date")).scalar()
    if e is None:
        e = bounds_from.select(F.max("date")).scalar()
    return daily.where((date >= s) & (date <= e))


def _long_sum(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).cast("long")


def summary_totals(repo_daily: DataFrame) -> DataFrame:
    """One row of total stars, forks, issues and PRs; zeros, never nulls, when there is no row."""
    return repo_daily.agg(
        _long_sum("num_stars").alias("total_stars"),
        _long_sum("num_forks").alias("total_forks"),
        _long_sum("num_issues_created").alias("total_issues"),
        _long_sum("num_prs_created").alias("total_prs"),
    )


def repo_totals(repo_daily: DataFrame) -> DataFrame:
    """Each (repo_id, repo_name)'s four metrics summed over its days; null keys left out."""
    return (
        repo_daily.where(F.col("repo_id").isNotNull() & F.col("repo_name").isNotNull())
        .groupBy("repo_id", "repo_name")
        .agg(*[_long_sum(m).alias(m) for m in REPO_METRICS])
    )


def user_totals(user_daily: DataFrame) -> DataFrame:
    """Each (user_id, user_login)'s metrics summed over its days, plus ``total_activity``."""
    summed = (
        user_daily.where(F.col("user_id").isNotNull() & F.col("user_login").isNotNull())
        .groupBy("user_id", "user_login")
        .agg(*[_long_sum(m).alias(m) for m in USER_METRICS])
    )
    return summed.withColumn("total_activity", sum((F.col(m) for m in USER_METRICS[1:]), F.col(USER_METRICS[0])))


def _ranked_top(df: DataFrame, order: list[Column], n: int, columns: list[str]) -> DataFrame:
    if n < 1:
        raise ValueError("N must be a positive integer")
    top = df.orderBy(*order).limit(n)
    # The window sees at most n rows: the limit has already cut the input to the top n.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *columns)


def top_repos(repo_totals_df: DataFrame, metric: str, n: int = 20) -> DataFrame:
    """The ``n`` repositories with the highest ``metric``; ties to the lower id, then name."""
    if metric not in REPO_METRICS:
        raise ValueError(f"unknown repository metric {metric!r}")
    order = [F.col(metric).desc(), F.col("repo_id").asc(), F.col("repo_name").asc()]
    return _ranked_top(repo_totals_df, order, n, ["repo_id", "repo_name", metric])


def top_users(user_totals_df: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` users with the highest activity score, with its three components."""
    order = [F.col("total_activity").desc(), F.col("user_id").asc(), F.col("user_login").asc()]
    return _ranked_top(user_totals_df, order, n, ["user_id", "user_login", *USER_METRICS, "total_activity"])


def daily_trend(repo_daily: DataFrame) -> DataFrame:
    """Per date with stored rows: the four metrics summed over all rows; ascending dates, no gaps filled."""
    return repo_daily.groupBy("date").agg(*[_long_sum(m).alias(m) for m in REPO_METRICS]).orderBy("date")


def week_start(date: Column | str = "date") -> Column:
    """The Monday on or before a date."""
    d = F.col(date) if isinstance(date, str) else date
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))


def _weekly(daily: DataFrame, id_col: str, name_col: str, metrics: tuple[str, ...]) -> DataFrame:
    return (
        daily.withColumn("week_start", week_start("date"))
        .groupBy("week_start", id_col, name_col)
        .agg(*[_long_sum(m).alias(m) for m in metrics], F.count_distinct("date").alias("days"))
    )


def weekly_repo_totals(repo_daily: DataFrame) -> DataFrame:
    """The repository table rolled up to calendar weeks starting on Monday, null keys kept.

    Stars and forks are sums of daily distinct counts, not distinct over the week.
    """
    return _weekly(repo_daily, "repo_id", "repo_name", REPO_METRICS)


def weekly_user_totals(user_daily: DataFrame) -> DataFrame:
    """The user table rolled up to calendar weeks starting on Monday, null keys kept.

    Starred projects are sums of daily distinct counts; ``days`` counts the user's active days.
    """
    return _weekly(user_daily, "user_id", "user_login", USER_METRICS)


def weekly_trending_repos(repo_daily: DataFrame, n: int = 20) -> DataFrame:
    """Per week, the ``n`` repositories that gained most stars against the week before.

    A repository is its id, so a rename is no gain. Weeks whose preceding week starts before the table does
    are left out: they have nothing whole to compare with. Ties go to the lower id.
    """
    if n < 1:
        raise ValueError("N must be a positive integer")
    named = repo_daily.where(F.col("repo_id").isNotNull() & F.col("repo_name").isNotNull())
    weekly = named.groupBy("repo_id", week_start("date").alias("week_start")).agg(
        F.max("repo_name").alias("repo_name"), _long_sum("num_stars").alias("num_stars")
    )
    before = Window.partitionBy("repo_id").orderBy("week_start")
    follows = F.lag("week_start").over(before) == F.date_sub("week_start", 7)
    previous = F.when(follows, F.lag("num_stars").over(before)).otherwise(0)
    order = Window.partitionBy("week_start").orderBy(F.col("gain").desc(), "repo_id")
    return (
        weekly.withColumn("previous_stars", previous)
        .where(F.date_sub("week_start", 7) >= named.select(F.min("date")).scalar())
        .withColumn("gain", F.col("num_stars") - F.col("previous_stars"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("week_start", "rank", "repo_id", "repo_name", "num_stars", "previous_stars", "gain")
    )


def weekly_user_retention(user_daily: DataFrame) -> DataFrame:
    """How many users of each cohort, the users first active in one week, are active again so many weeks later.

    A user is its id, whatever the login, and is active on every day that has a row.
    """
    dated = user_daily.where(F.col("user_id").isNotNull() & F.col("date").isNotNull())
    weeks = dated.select("user_id", week_start("date").alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy("user_id")).alias("cohort_week")
    later = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    active = weeks.select("week", cohort).groupBy("cohort_week", later).agg(F.count(F.lit(1)).alias("active_users"))
    # All users of a cohort are active in its first week.
    everyone = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return active.select("cohort_week", "weeks_later", everyone.alias("cohort_users"), "active_users")


def store_date_gaps(repo_daily: DataFrame) -> DataFrame:
    """Days inside the table's span with no row, with the stored days around each gap.

    Only the distinct dates (one row per stored day) reach the ordered window, so its single
    partition holds at most a few thousand rows whatever the table size.
    """
    days = repo_daily.select("date").where(F.col("date").isNotNull()).distinct()
    w = Window.orderBy("date")
    spans = days.select(F.col("date").alias("previous_date"), F.lead("date").over(w).alias("next_date")).where(
        F.datediff("next_date", "previous_date") > 1
    )
    return spans.select(
        F.explode(F.sequence(F.date_add("previous_date", 1), F.date_sub("next_date", 1))).alias("date"),
        "previous_date",
        "next_date",
    )


DASHBOARD_COLUMNS = (
    ("section", "string"),
    ("rank", "int"),
    ("date", "date"),
    ("entity_id", "bigint"),
    ("entity_name", "string"),
    ("stars", "bigint"),
    ("forks", "bigint"),
    ("issues", "bigint"),
    ("prs", "bigint"),
    ("starred_projects", "bigint"),
    ("total_activity", "bigint"),
)

_METRIC_LABEL = {"num_stars": "stars", "num_forks": "forks", "num_issues_created": "issues", "num_prs_created": "prs"}
_REPO_SECTION = {
    "num_stars": "top_repos_by_stars",
    "num_forks": "top_repos_by_forks",
    "num_issues_created": "top_repos_by_issues",
    "num_prs_created": "top_repos_by_prs",
}


def _section(df: DataFrame, section: str, mapping: dict[str, str]) -> DataFrame:
    cols = []
    for name, dtype in DASHBOARD_COLUMNS:
        if name == "section":
            cols.append(F.lit(section).alias(name))
        elif name in mapping:
            cols.append(F.col(mapping[name]).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def _repo_leaderboards(totals: DataFrame, n: int) -> DataFrame:
    """The first ``n`` repositories by each metric: one row per repository and metric, ranked within the metric.

    Spark cuts every task's rows to the first ``n`` per metric before it shuffles them.
    """
    if n < 1:
        raise ValueError("N must be a positive integer")
    entries = F.array(*[F.struct(F.lit(_REPO_SECTION[m]).alias("section"), F.col(m).alias("value")) for m in REPO_METRICS])
    order = Window.partitionBy("section").orderBy(F.col("value").desc(), "repo_id", "repo_name")
    ranked = totals.select("repo_id", "repo_name", F.inline(entries)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    own = {_METRIC_LABEL[m]: F.when(F.col("section") == _REPO_SECTION[m], F.col("value")) for m in REPO_METRICS}
    columns = {"section": F.col("section"), "rank": F.col("rank"), "entity_id": F.col("repo_id"), "entity_name": F.col("repo_name")} | own
    return ranked.select(*[columns.get(name, F.lit(None)).cast(dtype).alias(name) for name, dtype in DASHBOARD_COLUMNS])


def dashboard_report(
    repo_daily: DataFrame,
    user_daily: DataFrame,
    start: DateLike = None,
    end: DateLike = None,
    n: int = 20,
) -> DataFrame:
    """The whole report page as one tagged table: totals, five leaderboards and the trend.

    The date range applies to both tables and defaults to the repository table's bounds. The
    per-repository totals are computed once for all four leaderboards.
    """
    repo_f = report_range(repo_daily, repo_daily, start, end)
    user_f = report_range(user_daily, repo_daily, start, end)
    parts = [
        _section(
            summary_totals(repo_f),
            "summary_totals",
            {"stars": "total_stars", "forks": "total_forks", "issues": "total_issues", "prs": "total_prs"},
        )
    ]
    parts.append(_repo_leaderboards(repo_totals(repo_f), n))
    parts.append(
        _section(
            top_users(user_totals(user_f), n),
            "top_users_by_activity",
            {
                "rank": "rank",
                "entity_id": "user_id",
                "entity_name": "user_login",
                "starred_projects": "num_starred_projects",
                "issues": "num_issues_created",
                "prs": "num_prs_created",
                "total_activity": "total_activity",
            },
        )
    )
    parts.append(
        _section(
            daily_trend(repo_f),
            "daily_trend",
            {"date": "date", "stars": "num_stars", "forks": "num_forks", "issues": "num_issues_created", "prs": "num_prs_created"},
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Display labels of the report page, for tables shown to people.
TOP_USER_LABELS = {
    "user_login": "User",
    "num_starred_projects": "Stars Given",
    "num_issues_created": "Issues Opened",
    "num_prs_created": "PRs Opened",
    "total_activity": "Total",
}
TREND_LABELS = {
    "num_stars": "Stars",
    "num_forks": "Forks",
    "num_issues_created": "Issues Created",
    "num_prs_created": "PRs Created",
}


def with_labels(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Rename report columns to their display labels, keeping the other columns."""
    return df.withColumnsRenamed({k: v for k, v in labels.items() if k in df.columns})
