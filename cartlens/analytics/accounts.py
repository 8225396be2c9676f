"""Identity resolution for accounts that share email addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from cartlens.functions.conditions import present
from cartlens.functions.text import empty_to_null, strip
from cartlens.operators.components import connected_components
from cartlens.operators.joins import lookup_join
from cartlens.operators.skew import HotKeys
from cartlens.sources.workspace import materialize


def linked_accounts(raw: DataFrame) -> DataFrame:
    """Assign each account to a connected component of accounts linked by shared emails.

    Accounts sharing an email link only to its minimum user ID rather than pairwise, so a
    placeholder address adds one edge per account. The group ID is the group's minimum user ID.
    """
    user_id = col("user_id")
    min_user_id = col("holder")
    user_emails = raw.select(
        *[empty_to_null(strip(col(name))).alias(name) for name in ("user_id", "email")]
    ).filter(user_id.isNotNull())
    owners = (
        user_emails.filter(present("email"))
        .groupBy("email")
        .agg(F.min(user_id).alias("holder"))
    )
    edges = lookup_join(
        user_emails.distinct(), owners, ["email"], hot=HotKeys(user_emails, ["email"])
    )
    edges = materialize(edges.select(user_id, min_user_id), "account-links")

    components = connected_components(edges.toDF("a", "b")).withColumnRenamed(
        "node", "user_id"
    )
    accounts = (
        edges.groupBy(user_id)
        .agg(count_if(user_id == min_user_id).alias("emails_held"))
        .join(components, "user_id", "left")
        .withColumn("component", coalesce("component", user_id))
    )
    accounts = materialize(accounts, "accounts")
    groups = accounts.groupBy("component").agg(
        F.min(user_id).alias("group_id"),
        count("*").alias("group_accounts"),
        F.sum("emails_held").alias("group_emails"),
    )
    return lookup_join(accounts, groups, ["component"]).drop("component", "emails_held")
