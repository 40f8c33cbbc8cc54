"""Archive each closed month once, and restate it on demand to pick up late-arriving changes."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Literal

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderloom.periods import Period, add_months, parse_month
from orderloom.shop import Shop
from orderloom.sources.month_table import MonthTable
from orderloom.sources.storage import checkpoint

log = logging.getLogger(__name__)

# Exceptions raised by a failed Spark read or write.
SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


@dataclass(frozen=True)
class Archived:
    """Result of archiving one month."""

    month: date
    outcome: Literal["stored", "skipped", "empty", "failed"]
    lines: int = 0
    orders: int = 0


def last_month(shop: Shop) -> date:
    """Return the latest closed month, which is the month before the report month."""
    return add_months(shop.clock.month, -1)


def _store(lines: DataFrame, archive: MonthTable, month: date) -> Archived:
    if not archive.replace(lines.filter(col("order_month") == month)):
        log.warning(
            "There are no lines for %s; the archive is unchanged", f"{month:%Y-%m}"
        )
        return Archived(month, "empty")
    result = Archived(month, "stored", *archive.size([month]))
    log.info(
        "Archived %s: %d orders in %d lines",
        f"{month:%Y-%m}",
        result.orders,
        result.lines,
    )
    return result


def archive_month(
    shop: Shop, archive: MonthTable, month: str | None = None, force: bool = False
) -> Archived:
    """Archive all lines for a YYYY-MM month (default: last month), regardless of status.

    A month that is already archived is skipped unless `force` is set.
    """
    target_month = last_month(shop) if month is None else parse_month(month)
    if not force and archive.holds(target_month):
        log.info("%s is archived already", f"{target_month:%Y-%m}")
        return Archived(target_month, "skipped")
    return _store(
        shop.whole_lines_around(Period.months(target_month)), archive, target_month
    )


def restate_months(
    shop: Shop, archive: MonthTable, months: Sequence[str] = ()
) -> list[Archived]:
    """Overwrite archived YYYY-MM months (default: last month) with the current export data.

    If a month has no lines or its write fails, its existing rows are kept and the other months are still processed.
    """
    target_months = sorted(set(map(parse_month, months))) or [last_month(shop)]
    lines = checkpoint(shop.whole_lines_around(*map(Period.months, target_months)))
    results = []
    for month in target_months:
        try:
            results.append(_store(lines, archive, month))
        except SPARK_EXCEPTIONS:
            log.exception("Could not restate %s", f"{month:%Y-%m}")
            results.append(Archived(month, "failed"))
    log.info(
        "Restated %d of %d months",
        sum(result.outcome == "stored" for result in results),
        len(results),
    )
    return results
