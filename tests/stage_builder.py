"""A small stage built in the test session: one file per case the loader must handle.

Every file, record and value here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from tidemark.schemas import TABLE_COLUMNS

FILE_TYPES = {
    "period_begin": "date", "period_end": "date", "period_duration": "int", "region_type_id": "int",
    "table_id": "int", "property_type_id": "int", "homes_sold": "int", "inventory": "int", "median_dom": "int",
    "parent_metro_region_metro_code": "int", "last_updated": "timestamp", "period_begin_in_years": "int",
    "period_end_in_years": "int", "median_sale_price": "double", "median_list_price": "double",
    "median_ppsf": "double", "median_list_ppsf": "double", "months_of_supply": "double",
    "avg_sale_to_list": "double", "sold_above_list": "double",
}


def record(table_id: int, **override) -> dict:
    r = {
        "period_begin": "2024-05-01", "period_end": "2024-05-31", "period_duration": 30, "region_type": "place",
        "region_type_id": 6, "table_id": table_id, "is_seasonally_adjusted": "f", "city": "Town A",
        "state": "State", "state_code": "ST", "property_type": "All Residential", "property_type_id": 1,
        "median_sale_price": 300000.0, "median_list_price": 310000.0, "median_ppsf": 150.5,
        "median_list_ppsf": 155.25, "homes_sold": 12, "inventory": 40, "months_of_supply": 2.5,
        "median_dom": 30, "avg_sale_to_list": 0.98, "sold_above_list": 0.25,
        "parent_metro_region_metro_code": 123, "last_updated": "2025-03-10 14:00:00",
        "period_begin_in_years": 2024, "period_end_in_years": 2024, "period_begin_in_months": "May",
        "period_end_in_months": "May",
    }
    r.update(override)
    return r


def schema_of(names, types=None):
    types = types or {}
    return [(n, types.get(n, FILE_TYPES.get(n.lower(), "string"))) for n in names]


def build_stage(spark):
    base = "stage/transformed-data/run"
    when = dt.datetime(2025, 5, 22, 22, 0, 0)
    files, records = [], []

    def add(fid, name, schema, rows, minutes):
        files.append((fid, f"{base}/{name}", name, 100 * fid, when + dt.timedelta(minutes=minutes), schema))
        for i, r in enumerate(rows):
            records.append((fid, i, r if isinstance(r, str) else json.dumps(r)))

    good = [record(1), record(2, city="Town B")]
    add(1, "good.parquet", schema_of(TABLE_COLUMNS), good, 1)
    shuffled_names = [c.upper() for c in reversed(TABLE_COLUMNS)]
    add(2, "shuffled.parquet", schema_of(shuffled_names),
        [{k.upper(): r[k] for k in reversed(TABLE_COLUMNS)} for r in good], 2)
    drift_names = [c for c in TABLE_COLUMNS if c != "median_list_ppsf"] + ["source_note"]
    drift = [{**{k: v for k, v in record(3).items() if k != "median_list_ppsf"}, "source_note": "rerun"}]
    add(3, "drift.parquet", schema_of(drift_names), drift, 3)
    add(4, "timestamp_periods.parquet", schema_of(TABLE_COLUMNS, {"period_begin": "timestamp", "period_end": "timestamp"}),
        [record(4, period_begin="2024-05-01 00:00:00", period_end="2024-05-31 00:00:00")], 4)
    add(5, "bad_cell.parquet", schema_of(TABLE_COLUMNS, {"median_sale_price": "string"}),
        [record(5, median_sale_price="612500.0"), record(6, median_sale_price="NA")], 5)
    add(6, "truncated.parquet", None, [], 6)
    add(7, "_SUCCESS", None, [], 7)
    add(8, "notes.txt", None, [], 8)
    dupe_names = TABLE_COLUMNS + ["CITY"]
    add(9, "dupe_names.parquet", schema_of(dupe_names), [{**record(9), "CITY": "TOWN"}], 9)
    files_df = spark.createDataFrame(
        files,
        "file_id bigint, path string, file_name string, size_bytes bigint, modified_at timestamp, "
        "file_schema array<struct<name:string,type:string>>",
    )
    records_df = spark.createDataFrame(records, "file_id bigint, row_index bigint, record string")
    return files_df, records_df
