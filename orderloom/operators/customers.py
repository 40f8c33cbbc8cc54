"""Customer lifecycle metrics: acquisition, retention and churn.

A marketplace account can hold a large share of all orders. To avoid skew, orders are always pre-aggregated
per customer before any window or join on `customer_id`.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    collect_set,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    expr,
    isnotnull,
    lit,
    median,
    min_by,
    months_between,
    sequence,
    struct,
    transform,
    when,
)

from orderloom.functions import measures
from orderloom.functions.dates import days_between, month_start, timestamp_ntz_literal
from orderloom.functions.nested import explode_records
from orderloom.functions.numeric import (
    bucket_index,
    rounded_quotient,
    pct,
    truncate_or_zero,
    integer_pct,
    integer_divide,
)
from orderloom.functions.text import contains_any, masked_name
from orderloom.operators.gaps import fill_missing_slots, add_placeholder_rows
from orderloom.operators.joins import combine_summaries
from orderloom.operators.lines import exclude_guests, filter_by_periods, load_order
from orderloom.operators.quantiles import medians
from orderloom.operators.ranking import top_within
from orderloom.periods import DAY, Period
from orderloom.rules import Rules
from orderloom.shop import Shop, needs_report_day


def customer_months(
    shop: Shop, orders: DataFrame, also_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate orders by customer and month, adding the customer's `first_order_ts` and an `is_new` flag.

    Guest orders are grouped into one row per month with a null `is_new`. `also_by` adds grouping columns, which
    must have low cardinality because all of a customer's rows end up in one window partition.
    """
    monthly_totals = orders.groupBy("customer_id", "order_month", *also_by).agg(
        measures.orders(),
        measures.exact_rev(),
        F.min("order_ts").alias("first_order_ts"),
    )
    is_new = when(
        isnotnull("customer_id"), month_start("first_order_ts") == col("order_month")
    )
    return shop.with_first_orders(monthly_totals).withColumn("is_new", is_new)


def customer_mix_aggregates() -> list[Column]:
    """Return aggregates that count total, new and returning customers, given one `is_new` row per customer."""
    return [
        F.count("is_new").alias("customers"),
        count_if("is_new").alias("new_customers"),
        count_if(~col("is_new")).alias("returning_customers"),
    ]


def customer_mix(orders: DataFrame, period: Period) -> DataFrame:
    """Return a single row with the total, new and returning customer counts for `period`."""
    is_new = when(
        bool_or(period.holds()),
        F.min("order_ts") >= timestamp_ntz_literal(period.start),
    )
    return (
        exclude_guests(orders)
        .groupBy("customer_id")
        .agg(is_new.alias("is_new"))
        .agg(*customer_mix_aggregates())
    )


def customer_mix_since(customers: DataFrame, start: datetime) -> DataFrame:
    """Compute `customer_mix` from `start` to the report day, using only first and last order timestamps."""
    active = customers.filter(customers.last_order_ts >= timestamp_ntz_literal(start))
    return active.withColumn(
        "is_new", active.first_order_ts >= timestamp_ntz_literal(start)
    ).agg(*customer_mix_aggregates())


def customer_month_status(shop: Shop) -> DataFrame:
    """Flag each customer as new or returning for every month in which they ordered."""
    return customer_months(shop, exclude_guests(shop.orders)).select(
        "order_month",
        "customer_id",
        "first_order_ts",
        "is_new",
        "orders",
        truncate_or_zero("exact_rev").alias("rev"),
    )


@needs_report_day
def new_customer_trend(shop: Shop, months: int = 6) -> DataFrame:
    """Count new and returning customers for each of the last `months` months."""
    report_months = shop.clock.last_months(months)
    shop = shop.focused_on(Period.months(report_months[0], months))
    active = customer_months(shop, exclude_guests(shop.orders)).filter(
        col("order_month") >= report_months[0]
    )
    return (
        add_placeholder_rows(
            active.select("order_month", "is_new"), "order_month", report_months
        )
        .groupBy("order_month")
        .agg(*customer_mix_aggregates())
        .withColumns(
            {
                "new_pct": pct("new_customers", "customers"),
                "returning_pct": pct("returning_customers", "customers"),
            }
        )
    )


def customer_trend(shop: Shop) -> DataFrame:
    """Compare the last 30 days with the prior 90 days, scaling the prior counts and revenue to 30 days."""
    recent = shop.clock.look_back(29 * DAY)
    prior = Period(recent.start - 90 * DAY, recent.start)
    period_index = when(recent.holds(), 0).when(prior.holds(), 1).otherwise(2)
    shop = shop.focused_on(Period(prior.start, recent.end))
    per_customer = shop.orders.groupBy("customer_id", period_index.alias("age")).agg(
        measures.orders(),
        measures.exact_rev(),
        F.min("order_ts").alias("first_order_ts"),
    )
    period_start = when(col("age") == 0, timestamp_ntz_literal(recent.start)).otherwise(
        timestamp_ntz_literal(prior.start)
    )
    is_new = when(isnotnull("customer_id"), col("first_order_ts") >= period_start)
    flagged = (
        shop.with_first_orders(per_customer)
        .withColumn("is_new", is_new)
        .filter("age < 2")
    )
    period_totals = (
        add_placeholder_rows(flagged, "age", [0, 1])
        .groupBy("age")
        .agg(
            F.sum("orders").alias("orders"),
            *customer_mix_aggregates(),
            measures.rev("exact_rev"),
            integer_divide(F.sum("exact_rev"), F.sum("orders")).alias("aov"),
            expr("count_if(customer_id IS NOT NULL AND orders > 1)").alias("repeaters"),
        )
    )
    is_recent = col("age") == 0
    scaled_cols = ("orders", "customers", "new_customers", "returning_customers", "rev")
    return period_totals.select(
        when(is_recent, "recent").otherwise("prior").alias("period"),
        *[
            rounded_quotient(name, when(is_recent, 1).otherwise(3)).alias(name)
            for name in scaled_cols
        ],
        "aov",
        pct("new_customers", "customers").alias("new_pct"),
        pct("repeaters", "customers").alias("repeat_pct"),
    )


def activity_tiers(shop: Shop) -> DataFrame:
    """Count customers per activity tier, from active to lost, based on days since their last order."""
    tier_names, lower_bounds = zip(*shop.rules.activity_tiers)
    recency_days = days_between(
        col("last_order_ts"), timestamp_ntz_literal(shop.clock.eod)
    )
    customers = shop.customers.select(
        bucket_index(recency_days, lower_bounds).alias("band")
    )
    counts = customers.agg(
        F.count("*").alias("everyone"), _band_counts(len(lower_bounds))
    )
    tiers = explode_records(
        {"tier": tier, "tier_name": name, "customers": counts.per_band[tier]}
        for tier, name in enumerate(tier_names)
    )
    return counts.select("everyone", tiers).select(
        "tier",
        "tier_name",
        "customers",
        integer_pct("customers", "everyone").alias("customer_pct"),
    )


def _band_counts(num_bands: int) -> Column:
    """Return an aggregate that builds an array of row counts for `band` values 1 to `num_bands`."""
    return array(
        *[count_if(col("band") == band) for band in range(1, num_bands + 1)]
    ).alias("per_band")


def first_vs_repeat_order(shop: Shop) -> DataFrame:
    """Compare the value of customers' first orders with that of their repeat orders.

    Repeat orders are derived by subtracting first orders from all orders, which avoids ranking orders per customer.
    """
    orders, customers = shop.history()
    all_as_repeat = exclude_guests(orders).selectExpr(
        "order_total", "'repeat' AS order_kind", "1 AS weight"
    )
    adjustments = explode_records(
        [{"order_kind": "first", "weight": 1}, {"order_kind": "repeat", "weight": -1}]
    )
    weighted = all_as_repeat.unionByName(
        customers.select(customers.first_total.alias("order_total"), adjustments)
    )
    stats = add_placeholder_rows(
        medians(weighted, ["order_kind"], "order_total", "weight"),
        "order_kind",
        ["first", "repeat"],
    )
    return combine_summaries(stats, keys=["order_kind"]).select(
        "order_kind",
        truncate_or_zero("size").alias("orders"),
        integer_divide("total", "size").alias("aov"),
        truncate_or_zero("median").alias("median_order"),
    )


def repeat_order_value(customers: DataFrame) -> DataFrame:
    """Return a single row with `repeat_aov`, the average order value excluding each customer's first order."""
    repeat_spend = expr("sum(spend - first_total)")
    repeat_orders = expr("sum(orders - 1)")
    return customers.agg(
        integer_divide(repeat_spend, repeat_orders).alias("repeat_aov")
    )


def repurchase_intervals(shop: Shop) -> DataFrame:
    """Return the distribution of days between first and second orders, with the repeat purchase rate."""
    bounds = shop.rules.repurchase_buckets
    labels = [f"{lower}-{upper - 1}" for lower, upper in zip(bounds, bounds[1:])] + [
        f"{bounds[-1]}+"
    ]
    interval_days = when(
        F.count("*") == 2, days_between(F.min("order_ts"), F.max("order_ts"))
    )
    customers = (
        top_within(exclude_guests(shop.orders), ["customer_id"], ["order_ts"], 2)
        .groupBy("customer_id")
        .agg(interval_days.alias("days"))
        .withColumn("band", bucket_index(col("days"), bounds))
    )
    # The built-in median is safe here: it keeps one counter per distinct value, and day counts have low cardinality.
    summary = customers.agg(
        _band_counts(len(bounds)),
        F.count("days").alias("repeaters"),
        truncate_or_zero(median("days")).cast("int").alias("median_days"),
        integer_divide(F.sum("days"), F.count("days")).cast("int").alias("mean_days"),
        integer_pct(F.count("days"), F.count("*")).alias("repeat_pct"),
    )
    buckets = explode_records(
        {"bucket": label, "customers": summary.per_band[index]}
        for index, label in enumerate(labels)
    )
    return summary.select("*", buckets).select(
        "bucket",
        "customers",
        integer_pct("customers", "repeaters").alias("customer_pct"),
        "median_days",
        "mean_days",
        "repeat_pct",
    )


def top_customers(shop: Shop, count: int = 15) -> DataFrame:
    """Return each month's top `count` customers by revenue, with masked names."""
    customer_name = min_by("customer_name", struct(*load_order())).alias(
        "customer_name"
    )
    grouped = exclude_guests(shop.orders).groupBy("order_month", "customer_id")
    spend = grouped.agg(customer_name, measures.orders(), measures.exact_rev())
    return top_within(
        spend, ["order_month"], [desc("exact_rev"), "customer_id"], count
    ).select(
        "order_month",
        "ranking",
        "customer_id",
        masked_name("customer_name", shop.rules).alias("masked_name"),
        "orders",
        truncate_or_zero("exact_rev").alias("rev"),
    )


def revenue_concentration(shop: Shop) -> DataFrame:
    """Return the share of each month's non-guest revenue that comes from its top 10 and top 20 customers."""
    spend = shop.orders.groupBy("order_month", "customer_id").agg(
        when(isnotnull("customer_id"), F.sum("order_total")).alias("spend")
    )
    monthly_totals = spend.groupBy("order_month").agg(
        truncate_or_zero(F.sum("spend")).alias("identified_rev")
    )
    top_customer_totals = (
        top_within(spend, ["order_month"], [desc_nulls_last("spend")], 20)
        .groupBy("order_month")
        .agg(
            truncate_or_zero(expr("sum(spend) FILTER (WHERE ranking <= 10)")).alias(
                "top10_rev"
            ),
            truncate_or_zero(F.sum("spend")).alias("top20_rev"),
        )
    )
    return combine_summaries(
        monthly_totals, top_customer_totals, keys=["order_month"]
    ).withColumns(
        {
            "top10_pct": pct("top10_rev", "identified_rev"),
            "top20_pct": pct("top20_rev", "identified_rev"),
        }
    )


def customer_flow(shop: Shop) -> DataFrame:
    """Count customers churned, retained and gained in the last `active_days` days versus the period before."""
    active_duration = shop.rules.active_days * DAY
    is_recent = shop.clock.look_back(active_duration).holds()
    return (
        exclude_guests(shop.orders_in(shop.clock.look_back(2 * active_duration)))
        .groupBy("customer_id")
        .agg(bool_or(is_recent).alias("recent"), bool_or(~is_recent).alias("prior"))
        .selectExpr(
            "count_if(prior AND NOT recent) AS churned",
            "count_if(prior AND recent) AS retained",
            "count_if(recent AND NOT prior) AS gained",
        )
    )


@needs_report_day
def monthly_churn(shop: Shop, months: int = 3) -> DataFrame:
    """For each of the last `months` months, count the previous month's customers and those who did not reorder."""
    baseline_month, *report_months = shop.clock.last_months(months + 1)
    active_months = collect_set("order_month").alias("bought_in")
    customers = (
        exclude_guests(shop.orders_in(Period.months(baseline_month, months + 1)))
        .groupBy("customer_id")
        .agg(active_months)
    )
    churn_flags = (
        customers.withColumn(
            "order_month",
            explode(transform("bought_in", lambda month: add_months(month, 1))),
        )
        .filter(col("order_month") <= report_months[-1])
        .selectExpr(
            "order_month", "NOT array_contains(bought_in, order_month) AS stayed_away"
        )
    )
    return (
        add_placeholder_rows(churn_flags, "order_month", report_months)
        .groupBy("order_month")
        .agg(
            F.count("stayed_away").alias("previous_customers"),
            count_if("stayed_away").alias("churned"),
        )
    )


def cohort_retention(shop: Shop) -> DataFrame:
    """Return retention and revenue for each monthly acquisition cohort, by months since the first order."""
    cohort_month = month_start("first_order_ts")
    activity = (
        customer_months(shop, exclude_guests(shop.orders))
        .groupBy(
            cohort_month.alias("cohort_month"),
            months_between("order_month", cohort_month)
            .cast("int")
            .alias("months_since"),
        )
        .agg(F.count("*").alias("active_customers"), measures.rev("exact_rev"))
    )
    cohort_age = months_between(lit(shop.clock.month), "cohort_month").cast("int")
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return fill_missing_slots(
        activity, ["cohort_month"], "months_since", sequence(lit(0), cohort_age)
    ).select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        pct("active_customers", cohort_size).alias("retention_pct"),
        "rev",
    )


def sales_by_level(orders: DataFrame) -> DataFrame:
    """Aggregate customers, orders and revenue by the loyalty level recorded on each order."""
    by_level = orders.filter("member_level IS NOT NULL").groupBy("member_level")
    return by_level.agg(
        measures.customers(), measures.orders(), measures.rev(), measures.aov()
    )


def member_level_sales(shop: Shop) -> DataFrame:
    """Return the current month's sales by loyalty level."""
    return sales_by_level(shop.orders_in(shop.clock.this_month))


def top_member_sales(orders: DataFrame, rules: Rules) -> DataFrame:
    """Return a single row of customer counts and revenue for senior, VIP and champion (senior or VIP) members."""
    is_senior = contains_any(col("member_level"), rules.senior_words)
    is_vip = contains_any(col("member_level"), rules.vip_words) & ~is_senior
    return sales_by_level(orders).agg(
        *[
            truncate_or_zero(F.sum(when(condition, col(metric)))).alias(
                f"{segment}_{metric}"
            )
            for segment, condition in (
                ("senior", is_senior),
                ("vip", is_vip),
                ("champion", is_senior | is_vip),
            )
            for metric in ("customers", "rev")
        ]
    )


def customer_health(shop: Shop) -> DataFrame:
    """Return the current month's new and returning customer mix, with sales for the top loyalty levels."""
    new_pct = pct("new_customers", "customers")
    this_month = shop.clock.this_month
    orders, customers = shop.history("member_level")
    mix = customer_mix_since(customers, this_month.start).select(
        "new_customers",
        "returning_customers",
        new_pct.alias("new_pct"),
        F.round(100 - new_pct, 1).alias("returning_pct"),
    )
    return combine_summaries(
        mix, top_member_sales(filter_by_periods(orders, this_month), shop.rules)
    )
