"""Order attribution based on the campaign, sales channel and notes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split_part,
    when,
)

from orderloom.functions.text import (
    contains_any,
    first_matching_label,
    is_blank,
    is_one_of,
    trim_whitespace,
)
from orderloom.rules import Rules
from orderloom.schema import NOTE_COLUMNS

# Patterns for a generated tracking code (lowercased, spaces removed) and for the digits of an order number.
TRACKING_CODE_PATTERN = r"(?U)^\s*[0-9]{8}[a-z0-9]+\s*\z"
ORDER_NUMBER_PATTERN = r"\p{Nd}{17}"


def is_agent(rules: Rules) -> Column:
    """Check whether the campaign names an agent: `role/name/place` or a job title, excluding ads and tracking codes."""
    campaign = col("campaign")
    return (
        campaign.isNotNull()
        & contains_any(campaign, ("/", *rules.agent_words))
        & ~contains_any(campaign, rules.advertising_words)
        & ~lower(replace(campaign, lit(" "))).rlike(TRACKING_CODE_PATTERN)
    )


def is_service_rep(rules: Rules) -> Column:
    """Check whether the campaign names a service rep, who re-enters orders on behalf of customers."""
    return contains_any(col("campaign"), rules.service_rep_words)


def ad_channel(campaign_lower: Column, rules: Rules) -> Column:
    """Map a lowercased campaign tag to its advertising channel."""
    return coalesce(
        first_matching_label(campaign_lower, rules.ad_channels),
        lit(rules.content_source),
    )


def sales_channel(source_lower: Column, rules: Rules) -> Column:
    """Map a lowercased order source to its sales channel."""
    is_direct = is_one_of(source_lower, ("", *rules.direct_channels)) | contains_any(
        source_lower, rules.direct_words
    )
    return coalesce(
        first_matching_label(source_lower, rules.sales_channels),
        when(is_direct, rules.direct_source).otherwise(rules.other_source),
    )


def agent_label(rules: Rules) -> Column:
    """Return a short display label for the campaign: the agent's name or the tag category."""
    campaign = trim_whitespace("campaign")
    role, name = (
        trim_whitespace(split_part(campaign, lit("/"), lit(part_num)))
        for part_num in (1, 2)
    )
    return coalesce(
        when(is_blank("campaign"), rules.no_agent_label),
        when(campaign.contains("/"), when(name != "", name).otherwise(role)),
        first_matching_label(campaign, rules.campaign_labels),
        when(
            (length(campaign) > 10) & campaign.rlike("^[0-9]"),
            rules.coded_campaign_label,
        ),
        campaign,
    )


def extract_order_ids() -> Column:
    """Extract the order ids from a line's notes in order of appearance, keeping duplicates."""
    prefixed_notes = regexp_replace(
        concat_ws(" ", *NOTE_COLUMNS), ORDER_NUMBER_PATTERN, "#$0"
    )
    return regexp_extract_all(prefixed_notes, lit(f"#{ORDER_NUMBER_PATTERN}"), 0)
