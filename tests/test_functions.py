"""Boundary tests for row-level rules, with hand-calculated expected values."""

import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from orderloom.functions import attribution, dates, numeric, parsing, status, text
from orderloom.operators.channels import with_source
from orderloom.operators.geography import with_city_and_town
from orderloom.periods import Period, ReportClock, add_months, parse_month
from orderloom.rules import DEFAULT_RULES, Rules


def texts(spark, **columns):
    return spark.createDataFrame(
        pa.table(
            {name: pa.array(values, pa.string()) for name, values in columns.items()}
        )
    )


def assert_maps(spark, column: str, expression, expected: dict):
    assert (
        dict(
            texts(spark, **{column: list(expected)})
            .select(column, expression)
            .collect()
        )
        == expected
    )


def test_timestamps_are_parsed_strictly(spark):
    valid = {
        "2026-04-02 10:00:59": datetime(2026, 4, 2, 10, 0, 59),
        "\N{IDEOGRAPHIC SPACE}2026/04/02 10:00\t": datetime(2026, 4, 2, 10),
        "2024-02-29": datetime(2024, 2, 29),
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
        "1678-01-01": datetime(1678, 1, 1),
        "2261/12/31 23:59:59\n": datetime(2261, 12, 31, 23, 59, 59),
    }
    invalid = [
        None,
        "",
        "2026-02-29",
        "2026-04/02",
        "2026-4-2",
        "2026-04-02T10:00:00",
        "2026-04-02 24:00:00",
        "2026-04-02 10:00:60",
        "2026-04-02 10",
        "2026-04-02  10:00",
        "2026-04-02 10:00:00Z",
        "1677-12-31",
        "2262-01-01",
        "２０２６-04-02",
        "2026-04-02 10:00:00.5",
    ]
    assert_maps(
        spark,
        "cell",
        parsing.parse_timestamp(col("cell")),
        valid | dict.fromkeys(invalid),
    )


def test_amounts_are_parsed_strictly(spark):
    valid = {
        "007": 7,
        " -0.5\xa0": Decimal("-0.5"),
        "999999999999.99": Decimal("999999999999.99"),
    }
    invalid = [
        None,
        "",
        "1,200",
        "+1",
        ".5",
        "5.",
        "1.234",
        "1e3",
        "１２",
        "1" * 13,
        "- 1",
        "NaN",
    ]
    assert_maps(
        spark, "cell", parsing.parse_amount(col("cell")), valid | dict.fromkeys(invalid)
    )


def test_trim_and_is_blank_use_the_same_whitespace_characters(spark):
    characters_df = texts(spark, cell=[chr(code_point) for code_point in range(0x3100)])
    rows = characters_df.select(
        "cell", text.is_blank("cell"), text.trim_whitespace("cell") == ""
    ).collect()
    assert {cell for cell, is_blank, _ in rows if is_blank} == set(text.WHITESPACE)
    assert {cell for cell, _, trims_to_empty in rows if trims_to_empty} == set(
        text.WHITESPACE
    )


def test_line_states(spark):
    expected = {
        (None, None): "sale",
        ("CANCELLED", "\tPaid"): "sale",
        ("done", "PAID"): "unpaid",
        ("done", "已退款"): "unpaid",
        ("\xa0取消", "paid"): "cancelled",
        ("取消中", " "): "sale",
    }
    order_statuses, payment_statuses = zip(*expected)
    lines_df = texts(
        spark, order_status=order_statuses, payment_status=payment_statuses
    )
    assert {
        row[:2]: row[2]
        for row in lines_df.select("*", status.line_state(DEFAULT_RULES)).collect()
    } == expected


def test_is_agent_distinguishes_agents_from_ads_and_codes(spark):
    agents = dict.fromkeys(["業務/A1/台中", "a/b", "店長"], True)
    non_agents = dict.fromkeys(["FB推流/A", "20260401abc123", "行銷", " ", None], False)
    assert_maps(
        spark, "campaign", attribution.is_agent(DEFAULT_RULES), agents | non_agents
    )


def test_is_agent_supports_custom_keywords(spark):
    rules = Rules(agent_words=("rep",), advertising_words=())
    assert_maps(
        spark,
        "campaign",
        attribution.is_agent(rules),
        {"rep 7": True, "20260401 rep7": False, "店長": False},
    )


def test_source_labels(spark):
    expected = {
        ("online", None): "LINE 來源",
        ("campaign", None): "Instagram 來源",
        ("fb_line", None): "LINE 來源",
        (None, "fb_line"): "Facebook 來源",
        ("spring", "蝦皮"): "內容導流",
        ("客服/R1", "蝦皮"): "業務推薦",
        (" ", "蝦皮直播"): "蝦皮",
        (None, None): "直接/官網",
        (None, " Website "): "直接/官網",
        (None, "pos"): "其他",
    }
    campaigns, sources = zip(*expected)
    labelled_df = with_source(texts(spark, campaign=campaigns, order_source=sources))
    assert {row[:2]: row.source_label for row in labelled_df.collect()} == expected


def test_agent_labels(spark):
    expected = {
        None: "—",
        "業務/ A1 /台中": "A1",
        "業務/": "業務",
        "/": "",
        "FB推流": "FB",
        "fb推流": "來源",
        "20260401abc": "業務",
        "20260401ab": "20260401ab",
    }
    assert_maps(spark, "campaign", attribution.agent_label(DEFAULT_RULES), expected)


def test_order_ids_are_extracted_from_each_note_separately(spark):
    notes_df = texts(
        spark,
        order_note=["1" * 35 + " x" * 5000 + "2" * 9],
        admin_note=["2" * 8 + "\n#" + "３" * 18],
    )
    assert notes_df.select(attribution.extract_order_ids()).first()[0] == [
        "#" + digit * 17 for digit in "11３"
    ]


def test_names_are_masked_by_code_point(spark):
    expected = {
        None: "匿名",
        "\t": "匿名",
        "王": "王",
        " 王明": "王O",
        "歐陽小明": "歐O明",
        "𠮷田": "𠮷O",
    }
    assert_maps(spark, "name", text.masked_name("name"), expected)


def test_cities_and_towns(spark):
    expected = {
        "新竹縣竹北市光明路": ("新竹縣", "竹北市"),
        "台東縣 台東市中華路": ("台東縣", "臺東市"),
        "臺北市中山區市民大道": ("台北市", "中山區市"),
        "新北市近台北市": ("台北市", "近臺北市"),
        "板橋區文化路": ("未知", "板橋區"),
        "200上海市": ("上海市", None),
        "Tokyo": ("未知", None),
        None: ("未知", None),
    }
    result_df = with_city_and_town(texts(spark, city=list(expected)), address="city")
    assert {
        row.city: (row.clean_city, row.town) for row in result_df.collect()
    } == expected


def test_percentages_round_the_exact_ratio_half_even(spark):
    rng = random.Random(0)
    large_base = 2000 * 10**12
    pairs = [(part, 2000) for part in range(-9, 10)] + [
        (3 * 10**12 + offset, large_base) for offset in (-1, 0, 1)
    ]
    pairs += [
        (
            rng.randint(-(10**15), 10**15),
            rng.choice([-1, 1]) * rng.randint(10**6, 10**15),
        )
        for _ in range(300)
    ]
    ratios_df = spark.createDataFrame(
        pa.table(list(zip(*pairs)), names=["part", "base"])
    )
    for part, base, rounded, quotient in ratios_df.select(
        "*", numeric.pct("part", "base"), numeric.integer_divide("part", "base")
    ).collect():
        assert rounded == float(round(Fraction(100 * part, base), 1))
        assert quotient == int(Fraction(part, base))


def test_division_by_zero_does_not_raise(spark):
    one, zero = lit(1), col("id")
    expressions = (
        numeric.pct(one, zero),
        numeric.pct_or_null(one, zero),
        numeric.integer_divide(one, zero),
    )
    assert tuple(spark.range(1).select(*expressions).first()) == (0, None, 0)


def test_elapsed_time_ignores_daylight_saving(spark):
    start, end = (
        dates.timestamp_ntz_literal(datetime(2026, 3, day, 2, 30)) for day in (8, 9)
    )
    elapsed_df = spark.range(1).select(
        dates.hours_between(start, end), dates.days_between(start, end)
    )
    assert tuple(elapsed_df.first()) == (24, 1)


def test_calendar_boundaries():
    assert add_months(date(2024, 2, 29), -12) == date(2023, 2, 28)
    assert Period.quarter_before(date(2026, 3, 31)) == Period(
        datetime(2025, 10, 1), datetime(2026, 1, 1)
    )
    assert ReportClock(date(2026, 5, 2), datetime(2026, 5, 2)).week_start == datetime(
        2026, 5, 1
    )


@pytest.mark.parametrize(
    "month",
    ["2026-4", "2026-13", "2026-04-01", "2026/04", "２０２６-04", "2026-04\n", ""],
)
def test_malformed_months_are_rejected(month):
    with pytest.raises(ValueError, match="YYYY-MM"):
        parse_month(month)
