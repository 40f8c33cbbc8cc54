"""Tests for reconciling merged orders against their latest export, with hand-calculated expected values."""

from datetime import date, datetime
from decimal import Decimal

from orderloom.operators.reconciliation import reconcile_orders
from tests.support import line, order_id, raw_rows, table, collect_sorted_rows

MAY = date(2026, 5, 1)


def test_reports_discrepancies_between_merged_orders_and_latest_export(spark):
    modified_day_by_file = {
        "old.xlsx": 1,
        "new.csv": 2,
        "tie.csv": 2,
        "without rows.csv": 3,
    }
    listing = [
        {"file_name": name, "modified_at": datetime(2026, 6, day)}
        for name, day in modified_day_by_file.items()
    ]
    rows = [
        # A line was removed from the order.
        line(1, "2026-04-30", 900, None, source_file="old.xlsx"),
        line(1, "2026-05-01", "600.50", source_file="new.csv"),
        # The newer file shows a cancellation, but a CSV file never overrides a workbook.
        line(2, "2026-05-02", source_file="old.xlsx"),
        line(2, "2026-05-02", source_file="new.csv"),
        line(2, "2026-05-02", order_status="取消", source_file="tie.csv"),
        # No discrepancy: the newer row is ignored because its date is invalid.
        line(3, "2026-05-03", source_file="old.xlsx"),
        line(3, "soon", 5, source_file="new.csv"),
        # An unlisted file is included in the merge, but cannot be an order's latest export.
        line(4, "2026-05-04", 0, source_file="new.csv"),
        line(4, "2026-05-04", 0, payment_status="refunded", source_file="unlisted.csv"),
        line(5, "2026-05-05", source_file="unlisted.csv"),
    ]
    assert collect_sorted_rows(
        reconcile_orders(raw_rows(spark, rows), table(spark, "export_files", listing))
    ) == [
        (
            order_id(1),
            MAY,
            "new.csv",
            1,
            True,
            True,
            Decimal("600.50"),
            Decimal("600.50"),
            0,
        ),
        (order_id(2), MAY, "tie.csv", 0, True, False, 1000, 0, 1000),
        (order_id(4), MAY, "new.csv", 0, False, True, 0, 0, 0),
    ]
