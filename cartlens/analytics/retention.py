"""User retention, growth and survival analysis.

Each job first aggregates to one row per user, holding at most a set of months. That set and all
later results are bounded by the date range, so only one shuffle scales with the input size.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_append,
    array_contains,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    product,
    sequence,
    when,
    year,
)

from cartlens.functions.measures import unrounded_percentage
from cartlens.functions.times import (
    calendar_months_between,
    day_of,
    month_of,
    time_literal,
)


def _user_lifecycles(activity: DataFrame) -> DataFrame:
    """Return each user's earliest creation time, latest deletion time and set of login months."""
    users = activity.filter(col("user_id").isNotNull()).groupBy("user_id")
    return users.agg(
        F.min("account_created").alias("created"),
        F.max("account_deleted").alias("deleted"),
        collect_set(month_of(col("login_time"))).alias("months"),
    )


def cohort_retention(activity: DataFrame) -> DataFrame:
    """Return the percentage of each monthly cohort that logged in, by months since sign-up."""
    cohort = col("cohort_month")
    offset = col("month_offset")
    # Append one null month per user as a sentinel, so its count gives the cohort size.
    user_months = (
        _user_lifecycles(activity)
        .filter(col("created").isNotNull())
        .select(
            month_of(col("created")).alias("cohort_month"),
            explode(array_append("months", lit(None).cast("date"))).alias("month"),
        )
    )
    months_since_signup = calendar_months_between(cohort, col("month"))
    counts = user_months.groupBy(
        cohort, months_since_signup.alias("month_offset")
    ).count()
    cohort_size = F.max("count").over(Window.partitionBy(cohort))
    retention = counts.select(
        cohort,
        offset,
        cohort_size.alias("cohort_users"),
        col("count").alias("active_users"),
        unrounded_percentage(col("count"), cohort_size).alias("retention_rate"),
    )
    return retention.filter(offset >= 0)


def monthly_user_growth(activity: DataFrame) -> DataFrame:
    """Count new, retained, returning and lapsed users per month, including inactive months."""
    month = col("month_start")
    months = col("months")
    user_months = _user_lifecycles(activity).select(
        months, explode(months).alias("month_start")
    )
    counts = user_months.groupBy(month).agg(
        count("*").alias("active_users"),
        count_if(month == array_min(months)).alias("new_users"),
        count_if(array_contains(months, add_months(month, -1))).alias("retained_users"),
    )
    # Only one row per month remains. Explode each row to zero-fill any missing months after it.
    month_window = Window.orderBy(month)
    gap = coalesce(
        calendar_months_between(month, lead(month).over(month_window)), lit(1)
    )
    offset = col("step")
    metric_cols = counts.drop("month_start").columns
    gap_filled = (
        counts.withColumn("gap", gap)
        .withColumn("step", explode(sequence(lit(0), col("gap") - 1)))
        .select(
            add_months(month, offset).alias("month_start"),
            *[
                when(offset == 0, col(name)).otherwise(0).alias(name)
                for name in metric_cols
            ],
        )
    )
    active = col("active_users")
    new = col("new_users")
    retained = col("retained_users")
    return gap_filled.withColumns(
        {
            "returning_users": active - new - retained,
            "lapsed_users": lag(active, default=0).over(month_window) - retained,
        }
    )


def account_survival(activity: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for each sign-up year.

    An account still open on the ``as_of`` date is right-censored: it counts as at risk for as
    long as it has been observed, but not as churned.
    """
    created = day_of(col("created"))
    deleted = day_of(col("deleted"))
    as_of_date = day_of(time_literal(as_of))
    lifetimes = _user_lifecycles(activity).select(
        year(created).alias("signup_year"),
        datediff(least(deleted, as_of_date), created).alias("lifetime_days"),
        (deleted <= as_of_date).alias("has_churned"),
    )
    exit_counts = (
        lifetimes.filter(col("lifetime_days") >= 0)
        .groupBy("signup_year", "lifetime_days")
        .agg(count("*").alias("exits"), count_if("has_churned").alias("churned"))
    )
    cohort_window = Window.partitionBy("signup_year")
    at_risk = F.sum("exits").over(cohort_window.orderBy(desc("lifetime_days")))
    hazard = col("churned") / col("at_risk")
    survival = product(1 - hazard).over(cohort_window.orderBy("lifetime_days"))
    return exit_counts.withColumn("at_risk", at_risk).select(
        "signup_year",
        "lifetime_days",
        "at_risk",
        "churned",
        (col("exits") - col("churned")).alias("censored"),
        survival.alias("survival"),
    )
