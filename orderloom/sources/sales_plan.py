"""Parse the sales plan, a small hand-edited JSON file of monthly targets, quota holders and quotas.

The current format stores targets under `monthly` with `_default_monthly`; the legacy format stores them at the
root with `_default`. Values of the wrong type are treated as missing, so a typo never fails a report.
"""

import json
import re
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal
from typing import NamedTuple

# Monthly target used when the plan does not specify one.
FALLBACK_TARGET = 4_500_000

MONTH_KEY = re.compile(r"[0-9]{4}-[0-9]{2}")

# JSON keys of a quota holder, in `QuotaHolder` field order.
HOLDER_KEYS = ("id", "name", "match_type", "match_value", "note")


class QuotaHolder(NamedTuple):
    """A team or campaign with a quota, and the rule that attributes orders to it."""

    holder_id: str
    holder_name: str | None
    match_type: str | None
    match_value: str | None
    note: str | None


@dataclass(frozen=True)
class SalesPlan:
    """A parsed plan file. Month keys use the YYYY-MM format."""

    is_broken: bool = False
    is_legacy: bool = True
    default_target: int | None = None
    targets: dict[str, int] = field(default_factory=dict)
    legacy_default_target: int | None = None
    legacy_targets: dict[str, int] = field(default_factory=dict)
    holders: tuple[QuotaHolder, ...] = ()
    quotas: dict[str, dict[str, int]] = field(default_factory=dict)

    @classmethod
    def parse(cls, content: str) -> "SalesPlan":
        """Parse a plan. Return an empty plan with `is_broken` set if `content` is not a single JSON object."""
        try:
            root = json.loads(
                content,
                parse_float=Decimal,
                parse_int=Decimal,
                parse_constant=_reject_constant,
            )
        except (ValueError, ArithmeticError, RecursionError):
            root = None
        if not isinstance(root, dict):
            return cls(is_broken=True)
        root_amounts = _parse_amounts(root)
        return cls(
            is_legacy="monthly" not in root,
            default_target=root_amounts.get("_default_monthly"),
            targets=_parse_amounts(_filter_month_keys(root.get("monthly"))),
            legacy_default_target=root_amounts.get("_default"),
            legacy_targets=_filter_month_keys(root_amounts),
            holders=_parse_holders(root.get("quota_holders")),
            quotas={
                month: _parse_amounts(quotas)
                for month, quotas in _filter_month_keys(root.get("quotas")).items()
            },
        )

    @property
    def targets_in_force(self) -> dict[str, int]:
        """The effective per-month targets. Legacy targets are ignored when `default_target` is set."""
        return {
            **(self.legacy_targets if self.default_target is None else {}),
            **self.targets,
        }

    @property
    def default_in_force(self) -> int:
        """The effective default for months without an explicit target."""
        return _coalesce_amounts(self.default_target, self.legacy_default_target)

    def target(self, month: date) -> int:
        """Return the revenue target for a month."""
        return self.targets_in_force.get(f"{month:%Y-%m}", self.default_in_force)

    def quotas_of(self, holder_id: str) -> dict[str, int]:
        """Return a holder's quotas by month."""
        return {
            month: quotas[holder_id]
            for month, quotas in self.quotas.items()
            if holder_id in quotas
        }

    def entries(self) -> list[dict]:
        """Flatten the plan into default, target, holder and quota records, according to its own format."""
        defaults, targets = (
            self.default_target,
            self.legacy_default_target,
        ), self.targets
        if self.is_legacy:
            defaults, targets = defaults[::-1], self.legacy_targets
        return [
            {"kind": "default", "amount": _coalesce_amounts(*defaults)},
            *(
                {"kind": "target", "plan_month": month, "amount": amount}
                for month, amount in targets.items()
            ),
            *({"kind": "holder", **holder._asdict()} for holder in self.holders),
            *(
                {
                    "kind": "quota",
                    "plan_month": month,
                    "holder_id": holder_id,
                    "amount": amount,
                }
                for month, quotas in self.quotas.items()
                for holder_id, amount in quotas.items()
            ),
        ]


DEFAULT_PLAN = SalesPlan()


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not a JSON value")


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with U+FFFD. JSON can escape them, but tables cannot store them."""
    return re.sub(r"[\ud800-\udfff]", "\N{REPLACEMENT CHARACTER}", text)


def _coalesce_amounts(*amounts: int | None) -> int:
    return next((amount for amount in amounts if amount is not None), FALLBACK_TARGET)


def _dict_or_empty(node: object) -> dict:
    return node if isinstance(node, dict) else {}


def _filter_month_keys(node: object) -> dict:
    return {
        key: value
        for key, value in _dict_or_empty(node).items()
        if MONTH_KEY.fullmatch(key)
    }


def _parse_amounts(node: object) -> dict[str, int]:
    """Return the numeric entries that fit in a bigint, truncated toward zero."""
    return {
        _replace_lone_surrogates(key): int(value)
        for key, value in _dict_or_empty(node).items()
        if isinstance(value, Decimal) and -(2**63) <= value < 2**63
    }


def _parse_holders(node: object) -> tuple[QuotaHolder, ...]:
    """Parse the holders that have an id, deduplicating by id and keeping the last occurrence."""
    holders_by_id = {}
    for entry in map(_dict_or_empty, node if isinstance(node, list) else []):
        fields = {
            key: _replace_lone_surrogates(value)
            for key, value in entry.items()
            if isinstance(value, str)
        }
        if "id" in fields:
            holders_by_id[fields["id"]] = QuotaHolder(*map(fields.get, HOLDER_KEYS))
    return tuple(holders_by_id.values())
