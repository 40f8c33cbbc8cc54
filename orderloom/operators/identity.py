"""Identity resolution: link one person's accounts so that they are not counted as several new customers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    lower,
    regexp_replace,
    size,
)

from orderloom.functions.nested import explode_records
from orderloom.functions.text import trim_whitespace
from orderloom.operators.graphs import connected_components
from orderloom.operators.joins import skew_join
from orderloom.operators.lines import exclude_guests
from orderloom.operators.ranking import top_within
from orderloom.shop import Shop
from orderloom.sources.storage import checkpoint


def customer_identity_groups(shop: Shop, max_accounts: int = 20) -> DataFrame:
    """Group accounts linked by a shared email address or phone number, directly or transitively.

    A contact shared by more than `max_accounts` accounts is treated as a placeholder and ignored.
    """
    contacts = {
        "email": lower(trim_whitespace("email")),
        "phone": regexp_replace("phone", "[^0-9]+", ""),
    }
    account_contacts = checkpoint(
        exclude_guests(shop.lines)
        .select(
            "customer_id",
            explode_records(
                {"kind": kind, "contact": value} for kind, value in contacts.items()
            ),
        )
        .distinct()
    )
    # Collect at most max_accounts + 1 accounts per contact, which is enough to detect a placeholder.
    edges = (
        top_within(
            account_contacts.filter("contact <> ''"),
            ["kind", "contact"],
            ["customer_id"],
            max_accounts + 1,
        )
        .groupBy("kind", "contact")
        .agg(collect_list("customer_id").alias("accounts"))
        .filter(size("accounts").between(2, max_accounts))
        .selectExpr("explode(accounts) AS node", "array_min(accounts) AS other")
    )
    linked_accounts = connected_components(edges).selectExpr(
        "node AS customer_id", "component AS group_id"
    )
    group_sizes = linked_accounts.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    accounts = (
        account_contacts.select("customer_id")
        .distinct()
        .join(linked_accounts, "customer_id", "left")
    )
    accounts = accounts.withColumn("group_id", coalesce("group_id", "customer_id"))
    return skew_join(accounts, group_sizes, "group_id", "left").selectExpr(
        "customer_id", "group_id", "coalesce(group_size, 1) AS group_size"
    )
