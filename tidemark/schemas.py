"""Column lists and table schemas of the housing-market feed and its destination table."""

from __future__ import annotations

from pyspark.sql import types as T

# The 58 columns of the housing-market feed by city, in the order the feed publishes them.
RAW_FEED_COLUMNS: list[str] = [
    "period_begin", "period_end", "period_duration", "region_type", "region_type_id",
    "table_id", "is_seasonally_adjusted", "region", "city", "state", "state_code",
    "property_type", "property_type_id",
    "median_sale_price", "median_sale_price_mom", "median_sale_price_yoy",
    "median_list_price", "median_list_price_mom", "median_list_price_yoy",
    "median_ppsf", "median_ppsf_mom", "median_ppsf_yoy",
    "median_list_ppsf", "median_list_ppsf_mom", "median_list_ppsf_yoy",
    "homes_sold", "homes_sold_mom", "homes_sold_yoy",
    "pending_sales", "pending_sales_mom", "pending_sales_yoy",
    "new_listings", "new_listings_mom", "new_listings_yoy",
    "inventory", "inventory_mom", "inventory_yoy",
    "months_of_supply", "months_of_supply_mom", "months_of_supply_yoy",
    "median_dom", "median_dom_mom", "median_dom_yoy",
    "avg_sale_to_list", "avg_sale_to_list_mom", "avg_sale_to_list_yoy",
    "sold_above_list", "sold_above_list_mom", "sold_above_list_yoy",
    "price_drops", "price_drops_mom", "price_drops_yoy",
    "off_market_in_two_weeks", "off_market_in_two_weeks_mom", "off_market_in_two_weeks_yoy",
    "parent_metro_region", "parent_metro_region_metro_code", "last_updated",
]

# The 24 feed columns the cleaning keeps, in destination-table order.
FEED_COLUMNS: list[str] = [
    "period_begin", "period_end", "period_duration", "region_type", "region_type_id", "table_id",
    "is_seasonally_adjusted", "city", "state", "state_code", "property_type", "property_type_id",
    "median_sale_price", "median_list_price", "median_ppsf", "median_list_ppsf", "homes_sold",
    "inventory", "months_of_supply", "median_dom", "avg_sale_to_list", "sold_above_list",
    "parent_metro_region_metro_code", "last_updated",
]

# The ten measure columns; the table stores all of them as double.
MEASURE_COLUMNS: list[str] = [
    "median_sale_price", "median_list_price", "median_ppsf", "median_list_ppsf", "homes_sold",
    "inventory", "months_of_supply", "median_dom", "avg_sale_to_list", "sold_above_list",
]

# Integer id columns of the table.
INT_COLUMNS: list[str] = ["period_duration", "region_type_id", "table_id", "property_type_id"]

# Columns appended by the cleaning after the 24 selected ones.
DERIVED_COLUMNS: list[str] = [
    "period_begin_in_years", "period_end_in_years", "period_begin_in_months", "period_end_in_months",
]

PERIOD_COLUMNS: list[str] = ["period_begin", "period_end"]


def _table_type(name: str) -> T.DataType:
    if name in PERIOD_COLUMNS:
        return T.DateType()
    if name in INT_COLUMNS:
        return T.IntegerType()
    if name in MEASURE_COLUMNS:
        return T.DoubleType()
    if name == "last_updated":
        return T.TimestampNTZType()
    return T.StringType()


TABLE_COLUMNS: list[str] = FEED_COLUMNS + DERIVED_COLUMNS

# The destination table: 28 nullable columns in table order.
TABLE_SCHEMA = T.StructType([T.StructField(c, _table_type(c), True) for c in TABLE_COLUMNS])

# Spark type names of the table columns, as DESCRIBE prints them.
TABLE_TYPE_NAMES: dict[str, str] = {f.name: f.dataType.simpleString() for f in TABLE_SCHEMA.fields}

# One market observation: a city, property type, adjustment flag, period length and period start.
MARKET_KEY: list[str] = [
    "table_id", "property_type_id", "is_seasonally_adjusted", "period_duration", "period_begin",
]

# A market series: the market key without its period start.
SERIES_KEY: list[str] = MARKET_KEY[:-1]

RAW_FEED_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_FEED_COLUMNS])

_FEED_TEXTS = ["region", "parent_metro_region", *(f.name for f in TABLE_SCHEMA.fields if isinstance(f.dataType, T.StringType))]


def _feed_type(name: str) -> T.DataType:
    return T.StringType() if name in _FEED_TEXTS else TABLE_SCHEMA[name].dataType if name in TABLE_COLUMNS else T.DoubleType()


# All feed columns with types: like the table's where it has them, other measures as double.
TYPED_FEED_SCHEMA = T.StructType([T.StructField(c, _feed_type(c), True) for c in RAW_FEED_COLUMNS])
