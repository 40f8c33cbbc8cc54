"""Order analytics on Spark: from overlapping shop exports to daily and monthly reports."""

from orderloom.rules import Rules
from orderloom.shop import ExportShop, Shop
from orderloom.sources.sales_plan import SalesPlan
from orderloom.summaries import StoredShop

__all__ = ["ExportShop", "Rules", "SalesPlan", "Shop", "StoredShop"]
