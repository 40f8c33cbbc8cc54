"""Tests for parsing and importing hand-edited sales plans."""

import random
from datetime import date

import pytest

from orderloom.jobs.load import import_plans
from orderloom.sources.plan_files import ENTRY_FIELDS, parse_plans, read_plan
from orderloom.sources.sales_plan import FALLBACK_TARGET, SalesPlan
from tests.support import get_executed_plan, files, table, collect_sorted_rows

MAY = date(2026, 5, 1)


@pytest.mark.parametrize(
    ("content", "target"),
    [
        (
            '{"monthly": {"2026-05": 1}, "_default_monthly": 2, "2026-05": 3, "_default": 4}',
            1,
        ),
        (
            '{"monthly": {"2026-05": "1"}, "_default_monthly": 2, "2026-05": 3, "_default": 4}',
            2,
        ),
        ('{"monthly": [], "_default_monthly": true, "2026-05": 3, "_default": 4}', 3),
        ('{"2026-05": null, "_default": 4e0}', 4),
        ('{"monthly": {"2026-05": 7, "2026-05": 0}, "_default": 4}', 0),
        ('{"2026-05": -1.99}', -1),
        ('{"2026-05": 9007199254740993.9}', 9007199254740993),
        ('{"2026-05": 1e400}', FALLBACK_TARGET),
        ("{}", FALLBACK_TARGET),
    ],
)
def test_target_uses_highest_precedence_valid_amount(content, target):
    plan = SalesPlan.parse(content)
    assert (plan.target(MAY), plan.is_broken) == (target, False)


@pytest.mark.parametrize(
    "content",
    [
        "",
        "[]",
        "5",
        '{"_default": 1} x',
        '{"_default": NaN}',
        "{'_default': 1}",
        pytest.param("[" * 10**5, id="deep"),
    ],
)
def test_malformed_plan_contains_only_fallback_target(content):
    plan = SalesPlan.parse(content)
    assert plan.is_broken and plan.entries() == [
        {"kind": "default", "amount": FALLBACK_TARGET}
    ]


def test_replaces_lone_surrogates_and_preserves_amounts():
    plan = SalesPlan.parse(
        r'{"_default": 7, "_c": "\ud83d", "quota_holders": [{"id": "a\ud800"}], "quotas": {"2026-05": {"a\ud800": 3}}}'
    )
    assert (plan.target(MAY), plan.holders[0].holder_id, plan.quotas_of("a�")) == (
        7,
        "a�",
        {"2026-05": 3},
    )


def test_variant_parser_matches_python_parser(spark):
    rng = random.Random(0)
    keys = [
        "_default",
        "_default_monthly",
        "2026-05",
        "2026-0\\u0035",
        "2026-06",
        "2026-06\\n",
        "id",
        "name",
        '\\":',
    ]
    values = [
        "1",
        "-2.9",
        "3e2",
        "1e400",
        "9007199254740993.9",
        "9" * 20,
        '"4"',
        '"x\\\\"',
        "true",
        "null",
        "[]",
    ]

    def generate_members(depth: int) -> list[str]:
        return [
            f'"{rng.choice(keys)}" : {generate_node(depth - 1)}'
            for _ in range(rng.randrange(6))
        ]

    def generate_node(depth: int) -> str:
        return (
            f"{{{','.join(generate_members(depth))}}}"
            if depth and rng.random() < 0.9
            else rng.choice(values)
        )

    def generate_plan() -> str:
        holders = ",".join(generate_node(1) for _ in range(6))
        sections = [
            f'"monthly":{generate_node(1)}',
            f'"quotas":{generate_node(2)}',
            f'"quota_holders":[{holders}]',
            '"quotas":7',
        ]
        return f" {{{','.join(generate_members(1) + rng.sample(sections, rng.randrange(5)))}}}\n"

    malformed_plans = [
        "",
        "[]",
        "5",
        "{} x",
        "{}]",
        "{},{}",
        '{"a": NaN}',
        "{'a': 1}",
        '{"a": 1,}',
        '{"a',
        "[" * 10**5,
    ]
    contents = dict(
        enumerate([*malformed_plans, *(generate_plan() for _ in range(300))])
    )
    parsed_df = parse_plans(
        table(
            spark,
            "plan_files",
            files({str(index): text for index, text in contents.items()}),
        )
    )
    for row in parsed_df.collect():
        python_plan = SalesPlan.parse(contents[int(row.file_name)])
        assert row[1:4] == (
            python_plan.is_broken,
            python_plan.default_in_force,
            python_plan.targets_in_force,
        )
        expected = [
            tuple(map(entry.get, ("kind", *ENTRY_FIELDS)))
            for entry in python_plan.entries()
        ]
        assert sorted(map(tuple, row.entries), key=repr) == sorted(expected, key=repr)
    assert "Python" not in get_executed_plan(parsed_df)


def test_import_lists_all_malformed_plans(spark, tmp_path):
    names = [f"torn-{index:02}" for index in range(30)]
    import_plans(
        table(spark, "plan_files", files(dict.fromkeys(names, "{"))), str(tmp_path)
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "broken"))) == [
        (name,) for name in names
    ]


def test_missing_or_undecodable_file_uses_fallback_target(spark, tmp_path):
    (tmp_path / "utf16.json").write_text('{"_default": 1}', encoding="utf-16")
    (tmp_path / "plan.json").write_text('{"_default": 1}', encoding="utf-8")
    targets = [
        read_plan(spark, str(tmp_path / name)).target(MAY)
        for name in ("none.json", "utf16.json", "plan.json")
    ]
    assert targets == [FALLBACK_TARGET, FALLBACK_TARGET, 1]


def test_import_writes_four_tables_and_reports_malformed_files(spark, tmp_path, caplog):
    contents = {
        "new": """{"_default": 1, "_default_monthly": 2, "2026-04": 9, "monthly": {"2026-05": 3, "May": 4},
                   "quota_holders": [{"id": "a", "name": "Old"}, {"id": "a", "note": 5, "name": "New"}, 7],
                   "quotas": {"2026-05": {"b": 6.9}}}""",
        "old": '{"_default": 1, "_default_monthly": 2, "2026-04": 9}',
        "torn": '{"_default": 1',
    }
    import_plans(table(spark, "plan_files", files(contents)), str(tmp_path))

    def read_output(name):
        return collect_sorted_rows(spark.read.parquet(str(tmp_path / name)))

    assert read_output("defaults") == [
        ("new", 2),
        ("old", 1),
        ("torn", FALLBACK_TARGET),
    ]
    assert read_output("targets") == [("new", "2026-05", 3), ("old", "2026-04", 9)]
    assert read_output("holders") == [("new", "a", "New", None, None, None)]
    assert read_output("quotas") == [("new", "2026-05", "b", 6)]
    assert read_output("broken") == [("torn",)] and f"{tmp_path}/broken" in caplog.text
