"""SQL statements (DuckDB dialect) that state what the queries in ``queries`` return.

Each constant computes one query's result directly from the input tables, registered
as views under their table names. They are independent restatements used to check
the Spark jobs, not part of the jobs themselves. Queries with random or free-form
output (samples, previews, models) have none.
"""

from __future__ import annotations

from tidemark.schemas import (
    TYPED_FEED_SCHEMA,
    FEED_COLUMNS,
    INT_COLUMNS,
    MEASURE_COLUMNS,
    RAW_FEED_COLUMNS,
    TABLE_COLUMNS,
    TABLE_SCHEMA,
)

_KEY = "table_id, property_type_id, is_seasonally_adjusted, period_duration, period_begin"
_SERIES = "table_id, property_type_id, is_seasonally_adjusted, period_duration"
_OLDEST = "TIMESTAMP '0001-01-01 00:00:00'"


def _lenient_date(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, "
        f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]{{1,9}})?)?)?') "
        f"THEN try_cast(substr({col}, 1, 10) AS DATE) END"
    )


def _missing(col: str) -> str:
    return f"({col} IS NULL OR {col} = '')"


def _present_all(cols: list[str]) -> str:
    return " AND ".join(f"({c} IS NOT NULL AND {c} <> '')" for c in cols)


def _key_values(measures: list[str], key: str = _KEY, source: str = "market_stats", where: str = "TRUE") -> str:
    avgs = ", ".join(f"avg({m}) AS {m}" for m in measures)
    return f"""
    SELECT {key}, {avgs}
    FROM (
      SELECT *, coalesce(last_updated, {_OLDEST}) AS _v,
             max(coalesce(last_updated, {_OLDEST})) OVER (PARTITION BY {key}) AS _mv
      FROM {source} WHERE period_begin IS NOT NULL AND ({where})
    ) WHERE _v = _mv
    GROUP BY {key}"""


_MONTHLY_ALL_RES = "property_type_id = 1 AND is_seasonally_adjusted = 'f' AND period_duration = 30"

SELECT_COLUMNS = f"SELECT {', '.join(FEED_COLUMNS)} FROM market_feed"

DROP_NULL_ROWS = f"SELECT {', '.join(FEED_COLUMNS)} FROM market_feed WHERE {_present_all(FEED_COLUMNS)}"

STRIP_COMMAS = "SELECT table_id, city, replace(city, ',', '') AS city_clean FROM market_feed"

CAST_DATES = f"""
SELECT period_begin AS period_begin_text, period_end AS period_end_text,
       {_lenient_date('period_begin')} AS period_begin, {_lenient_date('period_end')} AS period_end
FROM market_feed"""

EXTRACT_YEAR = f"""
SELECT d.period_begin, d.period_end, CAST(year(d.period_begin) AS INT) AS period_begin_in_years,
       CAST(year(d.period_end) AS INT) AS period_end_in_years
FROM (SELECT {_lenient_date('period_begin')} AS period_begin, {_lenient_date('period_end')} AS period_end
      FROM market_feed) d"""

MONTH_NAME = f"""
SELECT d.period_begin, d.period_end, monthname(d.period_begin) AS period_begin_in_months,
       monthname(d.period_end) AS period_end_in_months
FROM (SELECT {_lenient_date('period_begin')} AS period_begin, {_lenient_date('period_end')} AS period_end
      FROM market_feed) d"""

FEED_NULL_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT CAST({i + 1} AS INT) AS position, '{c}' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE {_missing(c)}) AS missing_cells,
       count(*) FILTER (WHERE {c} = 'NA') AS na_cells,
       count(*) FILTER (WHERE {c} = 'NaN') AS nan_cells,
       count(*) FILTER (WHERE {c} <> '' AND regexp_full_match({c}, '\\s+')) AS blank_cells
FROM market_feed"""
    for i, c in enumerate(RAW_FEED_COLUMNS)
)

DROP_REASON_COUNTS = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing(c)}) AS rows_missing,
       count(*) FILTER (WHERE {_missing(c)} {''.join(f' AND NOT {_missing(p)}' for p in FEED_COLUMNS[:i])}) AS first_missing
FROM market_feed"""
    for i, c in enumerate(FEED_COLUMNS)
)

INVALID_PERIOD_VALUES = f"""
SELECT column_name, value, count(*) AS rows FROM (
  SELECT 'period_begin' AS column_name, period_begin AS value FROM market_feed
  UNION ALL SELECT 'period_end', period_end FROM market_feed
) WHERE value IS NOT NULL AND value <> '' AND {_lenient_date('value')} IS NULL
GROUP BY column_name, value"""

CITY_NAME_VARIANTS = """
SELECT table_id, list_sort(list(DISTINCT city)) AS spellings, count(*) AS rows
FROM market_feed WHERE table_id IS NOT NULL AND city IS NOT NULL AND city <> ''
GROUP BY table_id HAVING count(DISTINCT city) >= 2"""

DATASET_SHAPE = f"""
SELECT count(*) AS rows_before, CAST(58 AS INT) AS columns_before,
       count(*) FILTER (WHERE {_present_all(FEED_COLUMNS)}) AS rows_after, CAST(28 AS INT) AS columns_after
FROM market_feed"""

STATE_MONTH_SUMMARY = """
SELECT state_code, period_begin, property_type_id, is_seasonally_adjusted, count(*) AS rows,
       count(DISTINCT table_id) AS markets, sum(homes_sold) AS homes_sold, sum(inventory) AS inventory,
       avg(median_sale_price) AS avg_median_sale_price
FROM market_stats GROUP BY state_code, period_begin, property_type_id, is_seasonally_adjusted"""

CITY_YEAR_SUMMARY = f"""
SELECT table_id, period_begin_in_years, count(*) AS rows, sum(homes_sold) AS homes_sold,
       avg(median_sale_price) AS avg_median_sale_price, avg(median_dom) AS avg_median_dom
FROM market_stats WHERE {_MONTHLY_ALL_RES} GROUP BY table_id, period_begin_in_years"""

METRO_SUMMARY = f"""
SELECT parent_metro_region_metro_code, period_begin, count(DISTINCT table_id) AS cities,
       sum(homes_sold) AS homes_sold, sum(inventory) AS inventory, avg(median_sale_price) AS avg_median_sale_price
FROM market_stats WHERE {_MONTHLY_ALL_RES} GROUP BY parent_metro_region_metro_code, period_begin"""

ABSORPTION_RATE = f"""
SELECT state_code, period_begin, count(*) AS rows, sum(homes_sold) AS homes_sold, sum(inventory) AS inventory,
       CASE WHEN sum(inventory) <> 0 THEN sum(homes_sold) / sum(inventory) END AS absorption_rate
FROM market_stats WHERE {_MONTHLY_ALL_RES} AND homes_sold IS NOT NULL AND inventory IS NOT NULL
GROUP BY state_code, period_begin"""

HOMES_SOLD_ROLLUP = """
SELECT CAST(0 AS INT) AS level, state_code, table_id, property_type_id, sum(homes_sold) AS homes_sold, count(*) AS rows
FROM market_stats GROUP BY state_code, table_id, property_type_id
UNION ALL
SELECT 1, state_code, table_id, NULL, sum(homes_sold), count(*) FROM market_stats GROUP BY state_code, table_id
UNION ALL
SELECT 2, state_code, NULL, NULL, sum(homes_sold), count(*) FROM market_stats GROUP BY state_code
UNION ALL
SELECT 3, NULL, NULL, NULL, sum(homes_sold), count(*) FROM market_stats"""

SEASONAL_PROFILE = """
SELECT property_type_id, period_begin_in_months, avg_homes_sold,
       avg_homes_sold / avg(avg_homes_sold) OVER (PARTITION BY property_type_id) AS seasonal_index
FROM (SELECT property_type_id, period_begin_in_months, avg(homes_sold) AS avg_homes_sold FROM market_stats
      WHERE is_seasonally_adjusted = 'f' AND period_duration = 30 AND period_begin_in_months IS NOT NULL
        AND homes_sold IS NOT NULL
      GROUP BY property_type_id, period_begin_in_months)"""

LIST_SALE_GAP = """
SELECT state_code, period_begin_in_years, count(*) AS rows,
       avg((median_list_price - median_sale_price) / median_list_price) AS avg_gap
FROM market_stats WHERE median_list_price IS NOT NULL AND median_list_price > 0 AND median_sale_price IS NOT NULL
GROUP BY state_code, period_begin_in_years"""

PPSF_MEDIAN_BY_STATE = """
SELECT state_code, period_begin_in_years, count(*) AS values, quantile_cont(median_ppsf, 0.5) AS median_ppsf
FROM market_stats WHERE median_ppsf IS NOT NULL AND NOT isnan(median_ppsf)
GROUP BY state_code, period_begin_in_years"""

PROPERTY_TYPE_MIX = """
SELECT state_code, period_begin_in_years, property_type_id, homes_sold,
       CASE WHEN sum(homes_sold) OVER w <> 0 THEN homes_sold / sum(homes_sold) OVER w END AS share
FROM (SELECT state_code, period_begin_in_years, property_type_id, sum(homes_sold) AS homes_sold FROM market_stats
      WHERE property_type_id <> 1 AND is_seasonally_adjusted = 'f' AND period_duration = 30 AND homes_sold IS NOT NULL
      GROUP BY state_code, period_begin_in_years, property_type_id)
WINDOW w AS (PARTITION BY state_code, period_begin_in_years)"""

SUPPLY_HISTOGRAM = """
SELECT state_code, CAST(least(floor(months_of_supply), 12) AS INT) AS bucket, count(*) AS rows
FROM market_stats WHERE months_of_supply IS NOT NULL AND NOT isnan(months_of_supply) AND months_of_supply >= 0
GROUP BY state_code, least(floor(months_of_supply), 12)"""

FEED_FRESHNESS = """
SELECT state_code, max(last_updated) AS latest_update, max(period_end) AS latest_period_end, count(*) AS rows
FROM market_stats GROUP BY state_code"""

TABLE_COUNT = "SELECT count(*) AS number_of_records FROM market_stats"

DESCRIBE_TABLE = "SELECT * FROM (VALUES " + ", ".join(
    f"('{f.name}', '{f.dataType.simpleString()}')" for f in TABLE_SCHEMA.fields
) + ") AS t(col_name, data_type)"


def _change(months_back: int, prior: str, change: str) -> str:
    return f"""
WITH kv AS ({_key_values(['median_sale_price'])})
SELECT c.table_id, c.property_type_id, c.is_seasonally_adjusted, c.period_duration, c.period_begin,
       c.median_sale_price, p.median_sale_price AS {prior},
       CASE WHEN p.median_sale_price <> 0 THEN c.median_sale_price / p.median_sale_price - 1 END AS {change}
FROM kv c LEFT JOIN kv p
  ON c.table_id IS NOT DISTINCT FROM p.table_id AND c.property_type_id IS NOT DISTINCT FROM p.property_type_id
 AND c.is_seasonally_adjusted IS NOT DISTINCT FROM p.is_seasonally_adjusted
 AND c.period_duration IS NOT DISTINCT FROM p.period_duration
 AND p.period_begin = CAST(c.period_begin - INTERVAL {months_back} MONTH AS DATE)"""


PRICE_YOY_CHANGE = _change(12, "prior_year_price", "yoy_change")

PRICE_BREADTH_BY_STATE = f"""
WITH kv AS ({_key_values(['median_sale_price'], where=_MONTHLY_ALL_RES)}),
ch AS (
  SELECT c.table_id, c.period_begin,
         CASE WHEN p.median_sale_price <> 0 THEN c.median_sale_price / p.median_sale_price - 1 END AS yoy
  FROM kv c JOIN kv p
    ON c.table_id IS NOT DISTINCT FROM p.table_id AND c.property_type_id IS NOT DISTINCT FROM p.property_type_id
   AND c.is_seasonally_adjusted IS NOT DISTINCT FROM p.is_seasonally_adjusted
   AND c.period_duration IS NOT DISTINCT FROM p.period_duration
   AND p.period_begin = CAST(c.period_begin - INTERVAL 12 MONTH AS DATE)
),
st AS (
  SELECT table_id, arg_max(state_code, coalesce(last_updated, {_OLDEST})) AS state_code FROM market_stats
  WHERE {_MONTHLY_ALL_RES} AND state_code IS NOT NULL GROUP BY table_id
)
SELECT st.state_code, ch.period_begin, count(*) AS cities, count(*) FILTER (WHERE yoy > 0) AS rising,
       count(*) FILTER (WHERE yoy < 0) AS falling,
       CAST(count(*) FILTER (WHERE yoy > 0) AS DOUBLE) / count(*) AS share_rising
FROM ch LEFT JOIN st ON ch.table_id IS NOT DISTINCT FROM st.table_id
WHERE yoy IS NOT NULL
GROUP BY st.state_code, ch.period_begin"""
PRICE_MOM_CHANGE = _change(1, "prior_month_price", "mom_change")

ROLLING_INVENTORY = f"""
WITH kv AS ({_key_values(['inventory'])})
SELECT {_KEY}, inventory,
       CAST(count(inventory) OVER w AS INT) AS months_in_window, avg(inventory) OVER w AS rolling_inventory
FROM kv
WINDOW w AS (PARTITION BY {_SERIES} ORDER BY year(period_begin) * 12 + month(period_begin)
             RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)"""

HOTTEST_MARKETS = f"""
WITH kv AS ({_key_values(['sold_above_list'], where=_MONTHLY_ALL_RES)})
SELECT period_begin, rank, table_id, sold_above_list FROM (
  SELECT period_begin, table_id, sold_above_list,
         CAST(row_number() OVER (PARTITION BY period_begin ORDER BY sold_above_list DESC, table_id ASC NULLS LAST) AS INT) AS rank
  FROM kv WHERE sold_above_list IS NOT NULL
) WHERE rank <= 10"""

TOP_CITIES_BY_PRICE = f"""
WITH base AS (SELECT * FROM market_stats WHERE {_MONTHLY_ALL_RES} AND period_begin IS NOT NULL),
month AS (SELECT * FROM base WHERE period_begin = (SELECT max(period_begin) FROM base)),
kv AS ({_key_values(['median_sale_price'], source='month')}),
versions AS (SELECT table_id, coalesce(last_updated, {_OLDEST}) AS version, min(state_code) AS state_code, min(city) AS city
             FROM month GROUP BY ALL),
names AS (SELECT table_id, arg_max(struct_pack(state_code := state_code, city := city), version) AS w FROM versions GROUP BY table_id)
SELECT * FROM (
  SELECT n.w.state_code AS state_code,
         CAST(row_number() OVER (PARTITION BY n.w.state_code ORDER BY k.median_sale_price DESC, k.table_id ASC NULLS LAST) AS INT) AS rank,
         k.table_id, n.w.city AS city, k.median_sale_price
  FROM kv k LEFT JOIN names n ON k.table_id IS NOT DISTINCT FROM n.table_id
  WHERE k.median_sale_price IS NOT NULL
) WHERE rank <= 10"""

ADJUSTED_VS_UNADJUSTED = f"""
WITH kv AS ({_key_values(['homes_sold'], key='table_id, property_type_id, period_duration, period_begin, is_seasonally_adjusted')})
SELECT table_id, property_type_id, period_duration, period_begin,
       max(homes_sold) FILTER (WHERE is_seasonally_adjusted = 't') AS adjusted,
       max(homes_sold) FILTER (WHERE is_seasonally_adjusted = 'f') AS unadjusted,
       max(homes_sold) FILTER (WHERE is_seasonally_adjusted = 't')
         - max(homes_sold) FILTER (WHERE is_seasonally_adjusted = 'f') AS difference
FROM kv GROUP BY table_id, property_type_id, period_duration, period_begin
HAVING count(*) FILTER (WHERE is_seasonally_adjusted = 't') > 0
   AND count(*) FILTER (WHERE is_seasonally_adjusted = 'f') > 0"""

_ALL = ", ".join(TABLE_COLUMNS)

EMPTY_TABLE = f"SELECT {_ALL} FROM market_stats LIMIT 0"

DEDUPE_REPLAYED_ROWS = f"SELECT DISTINCT {_ALL} FROM market_stats"

LATEST_PER_MARKET = f"""
SELECT DISTINCT {_ALL} FROM (
  SELECT *, max(coalesce(last_updated, {_OLDEST})) OVER (PARTITION BY {_KEY}) AS _mv FROM market_stats
) WHERE coalesce(last_updated, {_OLDEST}) = _mv"""

DUPLICATE_KEY_REPORT = f"""
SELECT {_KEY}, count(*) AS rows,
       count(DISTINCT last_updated) + max(CASE WHEN last_updated IS NULL THEN 1 ELSE 0 END) AS versions,
       count(DISTINCT ({_ALL})) = 1 AS identical
FROM market_stats GROUP BY {_KEY} HAVING count(*) >= 2"""

CITY_DIRECTORY = f"""
SELECT table_id, l.city, l.state, l.state_code, l.parent_metro_region_metro_code,
       first_period_begin, last_period_begin, rows
FROM (
  SELECT table_id,
         max({{'v': coalesce(last_updated, {_OLDEST}), 'city': city, 'state': state, 'state_code': state_code,
              'parent_metro_region_metro_code': parent_metro_region_metro_code}}) AS l,
         min(period_begin) AS first_period_begin, max(period_begin) AS last_period_begin, count(*) AS rows
  FROM market_stats GROUP BY table_id
)"""

STALE_MARKETS = f"""
WITH latest AS (SELECT max(period_begin) AS m FROM market_stats)
SELECT {_SERIES}, max(period_begin) AS last_period_begin,
       CAST((year(l.m) * 12 + month(l.m)) - (year(max(period_begin)) * 12 + month(max(period_begin))) AS INT) AS months_behind
FROM market_stats, latest l WHERE period_begin IS NOT NULL
GROUP BY {_SERIES}, l.m HAVING max(period_begin) < l.m"""

SERIES_GAPS = """
WITH s AS (SELECT DISTINCT table_id, property_type_id, is_seasonally_adjusted, period_begin FROM market_stats
           WHERE period_duration = 30 AND period_begin IS NOT NULL),
b AS (SELECT table_id, property_type_id, is_seasonally_adjusted, min(period_begin) AS lo, max(period_begin) AS hi
      FROM s GROUP BY ALL),
m AS (SELECT b.table_id, b.property_type_id, b.is_seasonally_adjusted, CAST(g AS DATE) AS missing_period_begin
      FROM b, LATERAL generate_series(date_trunc('month', b.lo) + INTERVAL 1 MONTH, b.hi, INTERVAL 1 MONTH) AS t(g)
      WHERE CAST(g AS DATE) < b.hi)
SELECT * FROM m WHERE NOT EXISTS (
  SELECT 1 FROM s WHERE s.table_id IS NOT DISTINCT FROM m.table_id
    AND s.property_type_id IS NOT DISTINCT FROM m.property_type_id
    AND s.is_seasonally_adjusted IS NOT DISTINCT FROM m.is_seasonally_adjusted
    AND s.period_begin = m.missing_period_begin)"""


# The monthly refresh: cleaning, lenient dates, strict conversion.

def _int_text(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+') THEN try_cast({col} AS INT) END"


def _ts_text(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_cast({col} AS TIMESTAMP) END")


def _converted_feed() -> str:
    """Every feed row with its kept flag, its typed values and its failing-cell count."""
    nan_any = " OR ".join(f"coalesce(isnan(try_cast({m} AS DOUBLE)), FALSE)" for m in MEASURE_COLUMNS)
    typed = []
    fails = []
    for c in FEED_COLUMNS:
        if c in ("period_begin", "period_end"):
            typed.append(f"{_lenient_date(c)} AS {c}")
        elif c == "city":
            typed.append("replace(city, ',', '') AS city")
        elif c in INT_COLUMNS:
            typed.append(f"{_int_text(c)} AS {c}")
            fails.append(f"CASE WHEN {c} IS NOT NULL AND {_int_text(c)} IS NULL THEN 1 ELSE 0 END")
        elif c in MEASURE_COLUMNS:
            typed.append(f"try_cast({c} AS DOUBLE) AS {c}")
            fails.append(f"CASE WHEN {c} IS NOT NULL AND try_cast({c} AS DOUBLE) IS NULL THEN 1 ELSE 0 END")
        elif c == "last_updated":
            typed.append(f"{_ts_text(c)} AS {c}")
            fails.append(f"CASE WHEN {c} IS NOT NULL AND {_ts_text(c)} IS NULL THEN 1 ELSE 0 END")
        else:
            typed.append(c)
    return f"""
    SELECT {', '.join(typed)},
           ({_present_all(FEED_COLUMNS)}) AND NOT ({nan_any}) AS _kept,
           {' + '.join(fails)} AS _fails,
           {', '.join(f"{c} AS _text_{c}" for c in FEED_COLUMNS)}
    FROM market_feed"""


_TYPED_ROW = ", ".join(
    TABLE_COLUMNS[:24]
    + [
        "CAST(year(period_begin) AS VARCHAR) AS period_begin_in_years",
        "CAST(year(period_end) AS VARCHAR) AS period_end_in_years",
        "monthname(period_begin) AS period_begin_in_months",
        "monthname(period_end) AS period_end_in_months",
    ]
)

REFRESH_RUN_REPORT = f"""
WITH t AS ({_converted_feed()})
SELECT count(*) AS rows_read, count(*) FILTER (WHERE NOT _kept) AS rows_dropped,
       count(*) FILTER (WHERE _kept AND _fails > 0) AS rows_rejected,
       count(*) FILTER (WHERE _kept AND _fails = 0) AS rows_loaded
FROM t"""

MONTHLY_REFRESH = f"""
WITH t AS ({_converted_feed()})
SELECT {_TYPED_ROW} FROM t WHERE _kept AND _fails = 0"""

MONTHLY_REFRESH_APPEND = f"""
SELECT {_ALL} FROM market_stats
UNION ALL
({MONTHLY_REFRESH})"""

CONVERSION_REJECTS = f"""
WITH t AS ({_converted_feed()}),
cells AS (
  {' UNION ALL '.join(
      f"SELECT '{c}' AS column_name, _text_{c} AS value FROM t WHERE _kept AND _text_{c} IS NOT NULL AND {c} IS NULL"
      for c in INT_COLUMNS + MEASURE_COLUMNS + ['last_updated'])}
)
SELECT column_name, value, count(*) AS rows FROM cells GROUP BY column_name, value"""

SNAPSHOT_DIFF = f"""
WITH snap AS ({MONTHLY_REFRESH}),
rows AS (
  SELECT {_ALL}, bit_or(side) AS sides FROM (
    SELECT *, 1 AS side FROM snap UNION ALL SELECT {_ALL}, 2 AS side FROM market_stats
  ) GROUP BY ALL
)
SELECT {_KEY},
       CASE WHEN bit_or(sides) = 1 THEN 'added' WHEN bit_or(sides) = 2 THEN 'removed' ELSE 'changed' END AS change
FROM rows GROUP BY {_KEY}
HAVING bit_or(sides) <> 3 OR max(CASE WHEN sides <> 3 THEN 1 ELSE 0 END) = 1"""

UPSERT_SNAPSHOT = f"""
WITH snap AS ({MONTHLY_REFRESH})
SELECT {_ALL} FROM market_stats m WHERE NOT EXISTS (
  SELECT 1 FROM snap s WHERE s.table_id IS NOT DISTINCT FROM m.table_id
    AND s.property_type_id IS NOT DISTINCT FROM m.property_type_id
    AND s.is_seasonally_adjusted IS NOT DISTINCT FROM m.is_seasonally_adjusted
    AND s.period_duration IS NOT DISTINCT FROM m.period_duration
    AND s.period_begin IS NOT DISTINCT FROM m.period_begin)
UNION ALL SELECT * FROM snap"""

ROLLBACK_REFRESH = f"""
WITH versions AS (
  SELECT 1 AS version, 'load' AS operation, homes_sold FROM market_stats
  UNION ALL SELECT 2, 'refresh', homes_sold FROM ({MONTHLY_REFRESH})
  UNION ALL SELECT 3, 'restore', homes_sold FROM market_stats
)
SELECT version, operation, count(*) AS row_count, sum(homes_sold) FILTER (WHERE NOT isnan(homes_sold)) AS homes_sold,
       version > 1 AS readable, version = 3 AS is_current
FROM versions GROUP BY version, operation"""

# The notebook cleaning over the feed as text (no NaN drop, no conversion).
CLEAN_FEED_STRINGS = f"""
SELECT {_lenient_date('period_begin')} AS period_begin, {_lenient_date('period_end')} AS period_end,
       {', '.join('replace(city, \',\', \'\') AS city' if c == 'city' else c for c in FEED_COLUMNS[2:])},
       CAST(year({_lenient_date('period_begin')}) AS INT) AS period_begin_in_years,
       CAST(year({_lenient_date('period_end')}) AS INT) AS period_end_in_years,
       monthname({_lenient_date('period_begin')}) AS period_begin_in_months,
       monthname({_lenient_date('period_end')}) AS period_end_in_months
FROM market_feed WHERE {_present_all(FEED_COLUMNS)}"""

CLEAN_FEED_QUARANTINE = f"""
SELECT * FROM (
  SELECT {', '.join(FEED_COLUMNS)},
         list_filter([{', '.join(f"CASE WHEN {_missing(c)} THEN '{c}' END" for c in FEED_COLUMNS)}], lambda x: x IS NOT NULL)
           AS missing_columns
  FROM market_feed
) WHERE len(missing_columns) > 0"""

# Feed files landing over time are cleaned exactly as the notebook cleans the whole feed, except
# that a file read back turns empty cells into nulls, which the cleaning drops either way.
STREAM_CLEAN_FEED = CLEAN_FEED_STRINGS

RAW_FEED_AS_TEXT = f"SELECT {', '.join(f'NULLIF({c}, {chr(39)}{chr(39)}) AS {c}' for c in RAW_FEED_COLUMNS)} FROM market_feed"

LAND_RAW_FEED = "SELECT * FROM market_feed"


def _inferred_type_sql(c: str) -> str:
    present = f"({c} IS NOT NULL AND {c} <> '')"
    is_int = f"regexp_full_match({c}, '[+-]?[0-9]+') AND try_cast({c} AS INTEGER) IS NOT NULL"
    is_long = f"regexp_full_match({c}, '[+-]?[0-9]+') AND try_cast({c} AS BIGINT) IS NOT NULL"
    is_num = f"try_cast({c} AS DOUBLE) IS NOT NULL"
    is_date = f"regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_cast({c} AS DATE) IS NOT NULL"
    is_ts = (f"(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
             f"AND try_cast({c} AS TIMESTAMP) IS NOT NULL) OR ({is_date})")
    checks = [("int", is_int), ("bigint", is_long), ("double", is_num), ("date", is_date), ("timestamp", is_ts)]
    whens = " ".join(
        f"WHEN count(*) FILTER (WHERE {present} AND NOT coalesce({test}, false)) = 0 THEN '{name}'" for name, test in checks
    )
    return f"CASE WHEN count(*) FILTER (WHERE {present}) = 0 THEN 'string' {whens} ELSE 'string' END"


# Column types a full pass of inference gives the feed written as text: the narrowest of int,
# bigint, double (NaN and Infinity included), date, timestamp that every present cell fits.
SCAN_TSV_INFERRED = "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS INT) AS position, '{c}' AS column_name, {_inferred_type_sql(c)} AS inferred_type FROM market_feed"
    for i, c in enumerate(RAW_FEED_COLUMNS)
)


# The stage.

LIST_STAGE = "SELECT path, size_bytes, modified_at FROM staged_files"

SCAN_STAGE = """
SELECT f.path, r.row_index, r.record FROM staged_rows r JOIN staged_files f USING (file_id)
WHERE f.path LIKE '%.parquet' AND f.file_schema IS NOT NULL"""


def _value_sql(text: str, target: str) -> str:
    if target == "int":
        d = f"try_cast({text} AS DOUBLE)"
        return (f"coalesce({_int_text(text)}, CASE WHEN {d} = floor({d}) AND abs({d}) <= 2147483647 "
                f"THEN CAST({d} AS INT) END)")
    if target == "double":
        return f"try_cast({text} AS DOUBLE)"
    if target == "date":
        return _lenient_date(text)
    if target == "timestamp_ntz":
        return f"try_cast({text} AS TIMESTAMP)"
    return text


def _json_text(field: str) -> str:
    return f"json_extract_string(record, '$.\"' || {field} || '\"')"


EXTRACT_FIELDS = "SELECT file_id, row_index, " + ", ".join(
    f"{_value_sql(_json_text(repr(f.name)), f.dataType.simpleString())} AS {f.name}" for f in TABLE_SCHEMA.fields
) + " FROM staged_rows"


def _bind(exact: bool) -> str:
    """Per file: the matching file column's name and type for each table column."""
    parts = []
    for f in TABLE_SCHEMA.fields:
        test = f"x.name = '{f.name}'" if exact else f"lower(x.name) = '{f.name}'"
        parts.append(f"list_filter(file_schema, lambda x: {test})[1] AS _m_{f.name}")
    return ", ".join(parts)


def _verdict_sql(src_type: str, target: str) -> str:
    t = f"lower({src_type})"
    if target == "string":
        return "'ok'"
    if target == "int":
        return (f"CASE WHEN {t} IN ('int','integer','smallint','tinyint','short','byte') THEN 'ok' "
                f"WHEN {t} IN ('bigint','long','double','float','real','decimal','string') THEN 'parse' ELSE 'bad' END")
    if target == "double":
        return (f"CASE WHEN {t} IN ('int','integer','smallint','tinyint','short','byte','bigint','long','double',"
                f"'float','real','decimal') THEN 'ok' WHEN {t} = 'string' THEN 'parse' ELSE 'bad' END")
    if target == "date":
        return (f"CASE WHEN {t} = 'date' THEN 'ok' WHEN {t} = 'string' THEN 'parse' "
                f"WHEN {t} IN ('timestamp','timestamp_ntz','timestamp_ltz','datetime') THEN 'truncate' ELSE 'bad' END")
    if target == "timestamp_ntz":
        return (f"CASE WHEN {t} IN ('timestamp','timestamp_ntz','timestamp_ltz','datetime','date') THEN 'ok' "
                f"WHEN {t} = 'string' THEN 'parse' ELSE 'bad' END")
    return "'bad'"


def _stage_sql(exact: bool, only_selected: bool = True) -> str:
    """Per record of every file with a schema: typed values, failing cells and the file's errors."""
    values, fails, file_errs, truncs = [], [], [], []
    for f in TABLE_SCHEMA.fields:
        t = f.dataType.simpleString()
        m = f"_m_{f.name}"
        raw = f"CASE WHEN {m} IS NOT NULL THEN {_json_text(f'{m}.name')} END"
        values.append(f"{_value_sql(raw, t)} AS {f.name}")
        fails.append(f"CASE WHEN ({raw}) IS NOT NULL AND ({_value_sql(raw, t)}) IS NULL THEN 1 ELSE 0 END")
        if not exact:
            verdict = _verdict_sql(f"{m}.type", t)
            file_errs.append(f"CASE WHEN {m} IS NOT NULL AND {verdict} IN ('truncate', 'bad') THEN 1 ELSE 0 END")
            if f.name in ("period_begin", "period_end"):
                truncs.append(f"CASE WHEN {m} IS NOT NULL AND {verdict} = 'truncate' AND ({raw}) IS NOT NULL THEN 1 ELSE 0 END")
    dup = "0" if exact else (
        "CASE WHEN len(list_distinct(list_transform(file_schema, lambda x: lower(x.name)))) < len(file_schema) THEN 1 ELSE 0 END"
    )
    return f"""
    files AS (
      SELECT file_id, path, file_schema, path LIKE '%.parquet' AS selected, {_bind(exact)} FROM staged_files
    ),
    file_errors AS (
      SELECT file_id, path, selected,
             CASE WHEN NOT selected THEN 0 WHEN file_schema IS NULL THEN 1
                  ELSE {dup} + {' + '.join(file_errs) if file_errs else '0'} END AS file_errors
      FROM files
    ),
    conformed AS (
      SELECT r.file_id, r.row_index, {', '.join(values)}, {' + '.join(fails)} AS cell_errors,
             {' + '.join(truncs) if truncs else '0'} AS truncated
      FROM staged_rows r JOIN files f USING (file_id)
      WHERE f.file_schema IS NOT NULL {'AND f.selected' if only_selected else ''}
    ),
    status AS (
      SELECT e.file_id, e.path, e.selected, e.file_errors > 0 AS file_error,
             coalesce(c.rows_staged, 0) AS rows_staged, coalesce(c.rows_rejected, 0) AS rows_rejected,
             e.file_errors + coalesce(c.cell_errors, 0) AS errors
      FROM file_errors e LEFT JOIN (
        SELECT file_id, count(*) AS rows_staged, count(*) FILTER (WHERE cell_errors > 0) AS rows_rejected,
               sum(cell_errors) AS cell_errors
        FROM conformed GROUP BY file_id
      ) c USING (file_id)
    )"""


LOAD_STAGE_BY_NAME = f"""
WITH {_stage_sql(False)}
SELECT {_ALL} FROM conformed WHERE file_id IN (SELECT file_id FROM status WHERE selected AND errors = 0)"""

LATEST_OF_STAGE = f"""
WITH {_stage_sql(False)},
loaded AS (SELECT {_ALL} FROM conformed WHERE file_id IN (SELECT file_id FROM status WHERE selected AND errors = 0))
SELECT DISTINCT {_ALL} FROM (
  SELECT *, max(coalesce(last_updated, {_OLDEST})) OVER (PARTITION BY {_KEY}) AS _mv FROM loaded
) WHERE coalesce(last_updated, {_OLDEST}) = _mv"""

AUTO_INGEST_EVENTS = f"""
WITH {_stage_sql(False)}
SELECT {_ALL} FROM conformed WHERE file_id IN (
  SELECT file_id FROM status WHERE selected AND errors = 0
    AND path IN (SELECT object_key FROM file_events WHERE event_name LIKE 'ObjectCreated%'))"""

CONFORM_TYPES = f"""
WITH {_stage_sql(False, only_selected=False)}
SELECT file_id, row_index, {_ALL}, CAST(cell_errors + truncated AS INT) AS row_errors FROM conformed"""

def _validate_sql() -> str:
    branches = [
        "SELECT path, CAST(NULL AS BIGINT) AS row_index, CAST(NULL AS VARCHAR) AS column_name, "
        "CAST(NULL AS VARCHAR) AS value, CAST(NULL AS VARCHAR) AS expected_type, "
        "'unreadable' AS reason FROM files WHERE selected AND file_schema IS NULL"
    ]
    for f in TABLE_SCHEMA.fields:
        t = f.dataType.simpleString()
        m = f"_m_{f.name}"
        verdict = _verdict_sql(f"{m}.type", t)
        for kind in ("truncate", "bad"):
            branches.append(
                f"SELECT path, NULL, '{f.name}', NULL, '{t}', 'type' FROM files "
                f"WHERE selected AND {m} IS NOT NULL AND {verdict} = '{kind}'"
            )
        raw = f"CASE WHEN f.{m} IS NOT NULL THEN {_json_text(f'f.{m}.name')} END"
        branches.append(
            f"SELECT f.path, r.row_index, '{f.name}', {raw}, '{t}', 'conversion' "
            f"FROM staged_rows r JOIN files f USING (file_id) WHERE f.selected AND f.file_schema IS NOT NULL "
            f"AND ({raw}) IS NOT NULL AND ({_value_sql(raw, t)}) IS NULL"
        )
    return f"""
WITH files AS (
  SELECT file_id, path, file_schema, path LIKE '%.parquet' AS selected, {_bind(False)} FROM staged_files
)
{chr(10).join(('UNION ALL ' if i else '') + b for i, b in enumerate(branches))}"""


VALIDATE_STAGE = _validate_sql()

LOAD_STAGE_BY_MAPPING = f"""
WITH {_stage_sql(True)}
SELECT {_ALL} FROM conformed WHERE file_id IN (SELECT file_id FROM status WHERE selected AND errors = 0)"""

SKIP_BAD_FILES = f"""
WITH {_stage_sql(False)}
SELECT path, CASE WHEN NOT selected THEN 'ignored' WHEN errors > 0 THEN 'skipped' ELSE 'loaded' END AS status,
       CASE WHEN selected AND errors = 0 THEN rows_staged ELSE 0 END AS rows_loaded,
       CASE WHEN selected THEN errors ELSE 0 END AS errors
FROM status"""

RECONCILE_LOAD_COUNTS = f"""
WITH {_stage_sql(False)}
SELECT path, rows_staged, rows_rejected, file_error, CASE WHEN errors = 0 THEN rows_staged ELSE 0 END AS rows_loaded
FROM status WHERE selected"""

SCHEMA_DRIFT_REPORT = f"""
SELECT path,
  list_filter([{', '.join(repr(c) for c in TABLE_COLUMNS)}],
              lambda c: NOT list_contains(list_transform(file_schema, lambda x: lower(x.name)), c)) AS missing_columns,
  list_transform(list_filter(file_schema, lambda x: NOT list_contains([{', '.join(repr(c) for c in TABLE_COLUMNS)}],
                 lower(x.name))), lambda x: x.name) AS extra_columns,
  list_filter([{', '.join(
      f"CASE WHEN lower(list_filter(file_schema, lambda x: lower(x.name) = '{f.name}')[1].type) <> '{f.dataType.simpleString()}' "
      f"THEN '{f.name}' END" for f in TABLE_SCHEMA.fields)}], lambda x: x IS NOT NULL) AS type_changes
FROM staged_files WHERE file_schema IS NOT NULL"""

DUPLICATE_STAGED_FILES = """
WITH f AS (SELECT file_id, path, modified_at FROM staged_files WHERE path LIKE '%.parquet' AND file_schema IS NOT NULL),
ms AS (SELECT file_id, list_sort(list(record)) AS recs, count(*) AS records FROM staged_rows
       WHERE file_id IN (SELECT file_id FROM f) GROUP BY file_id),
j AS (SELECT f.file_id, f.path, f.modified_at, ms.recs, ms.records FROM f JOIN ms USING (file_id))
SELECT a.path, (SELECT b.path FROM j b WHERE b.recs = a.recs ORDER BY b.modified_at, b.path LIMIT 1) AS same_as,
       a.records
FROM j a WHERE EXISTS (SELECT 1 FROM j b WHERE b.recs = a.recs AND (b.modified_at, b.path) < (a.modified_at, a.path))"""

STREAM_ARRIVAL_COUNTS = """
WITH c AS (SELECT DISTINCT ON (object_key, sequencer) * FROM file_events
           WHERE event_name LIKE 'ObjectCreated%' AND object_key LIKE '%.parquet')
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS files, sum(size_bytes) AS bytes
FROM c GROUP BY ALL"""

STREAM_DEDUPE_NOTIFICATIONS = """
SELECT object_key, sequencer, min(event_time) AS event_time, min(received_at) AS first_received_at,
       count(*) AS deliveries, max(size_bytes) AS size_bytes
FROM file_events WHERE event_name LIKE 'ObjectCreated%' GROUP BY object_key, sequencer"""

_SAME_KEY = " AND ".join(f"e.{k} IS NOT DISTINCT FROM d.{k}" for k in _KEY.split(", "))

VERSION_HISTORY = f"""
WITH d AS (SELECT DISTINCT {_ALL} FROM market_stats),
later AS (SELECT d.*, e.last_updated AS later FROM d LEFT JOIN d e ON {_SAME_KEY} AND e.last_updated > coalesce(d.last_updated, {_OLDEST}))
SELECT {_ALL}, min(later) AS valid_to, min(later) IS NULL AS is_current FROM later GROUP BY {_ALL}"""

APPEND_IMPACT = f"""
WITH {_stage_sql(False)},
ordered AS (SELECT file_id, path, row_number() OVER (ORDER BY modified_at, path) AS place FROM staged_files
            WHERE file_id IN (SELECT file_id FROM status WHERE selected AND errors = 0)),
met AS (SELECT {_ALL}, 0 AS place FROM market_stats
        UNION ALL SELECT {_ALL}, place FROM conformed JOIN (SELECT file_id, place FROM ordered) USING (file_id)),
judged AS (SELECT place, min(place) OVER (PARTITION BY {_ALL}) < place AS same_row, min(place) OVER (PARTITION BY {_KEY}) < place AS same_key FROM met)
SELECT path, count(judged.place) AS records, count(*) FILTER (same_row) AS repeats,
       count(*) FILTER (NOT same_row AND same_key) AS revisions, count(*) FILTER (NOT same_key) AS additions
FROM ordered LEFT JOIN judged USING (place) GROUP BY path"""

# The listing has a schema exactly for complete files, and staged_rows holds their records.
AUDIT_STAGE_OBJECTS = """
SELECT path, file_schema IS NOT NULL AS readable, CASE WHEN file_schema IS NOT NULL THEN coalesce(n, 0) END AS row_count,
       CAST(len(file_schema) AS INT) AS column_count, CASE WHEN file_schema IS NOT NULL THEN TRUE END AS schema_matches
FROM staged_files LEFT JOIN (SELECT file_id, count(DISTINCT row_index) AS n FROM staged_rows GROUP BY file_id) USING (file_id)
WHERE path LIKE '%.parquet'"""

MISSED_NOTIFICATIONS = """
WITH e AS (
  SELECT object_key AS path, max(event_time) AS last_event_time,
         max(event_time) FILTER (WHERE event_name LIKE 'ObjectCreated%') AS made,
         max(event_time) FILTER (WHERE event_name LIKE 'ObjectRemoved%') AS gone
  FROM file_events WHERE event_name LIKE 'ObjectCreated%' OR event_name LIKE 'ObjectRemoved%' GROUP BY object_key),
c AS (SELECT coalesce(f.path, e.path) AS path, f.path IS NOT NULL AS listed, made, coalesce(made > gone, made IS NOT NULL) AS there, last_event_time
      FROM staged_files f FULL JOIN e ON f.path = e.path)
SELECT path, CASE WHEN NOT listed THEN 'unlisted' WHEN made IS NULL THEN 'missed' ELSE 'removed' END AS problem, last_event_time
FROM c WHERE path LIKE '%.parquet' AND listed <> there"""

STATE_PRICE_INDEX = f"""
WITH m AS (SELECT DISTINCT {_ALL} FROM market_stats
           WHERE {_MONTHLY_ALL_RES} AND table_id IS NOT NULL AND period_begin IS NOT NULL),
latest AS (SELECT * FROM m QUALIFY coalesce(last_updated, {_OLDEST}) = max(coalesce(last_updated, {_OLDEST}))
           OVER (PARTITION BY state_code, table_id, period_begin)),
months AS (SELECT state_code, table_id, period_begin, avg(median_sale_price) AS price FROM latest
           WHERE median_sale_price > 0 AND NOT isnan(median_sale_price) GROUP BY ALL),
years AS (SELECT coalesce(state_code, '?') AS s, table_id, year(period_begin) AS year, avg(price) AS price FROM months GROUP BY ALL),
changes AS (SELECT a.s, a.year, count(b.price) AS cities, exp(avg(ln(a.price / b.price))) AS change
            FROM years a LEFT JOIN years b ON a.s = b.s AND a.table_id = b.table_id AND a.year = b.year + 1 GROUP BY ALL)
SELECT nullif(s, '?') AS state_code, CAST(year AS INT) AS year, cities, change,
       CASE WHEN year = min(year) OVER (PARTITION BY s) THEN 100
            WHEN count(*) OVER w = count(change) OVER w + 1 THEN 100 * product(change) OVER w END AS price_index
FROM changes WINDOW w AS (PARTITION BY s ORDER BY year)"""

CITY_DASHBOARD = f"""
WITH t AS (SELECT DISTINCT * FROM ({MONTHLY_REFRESH}) WHERE {_MONTHLY_ALL_RES} AND period_begin IS NOT NULL),
latest AS (SELECT * FROM t QUALIFY last_updated = max(last_updated) OVER (PARTITION BY table_id, period_begin)),
months AS (SELECT table_id, period_begin, min(city) AS city, min(state_code) AS state_code, avg(median_sale_price) AS median_sale_price,
                  avg(homes_sold) AS homes_sold, avg(inventory) AS inventory, avg(months_of_supply) AS months_of_supply,
                  avg(median_dom) AS median_dom FROM latest GROUP BY ALL)
SELECT a.*, b.median_sale_price AS price_year_ago
FROM months a LEFT JOIN months b ON a.table_id = b.table_id AND a.period_begin = b.period_begin + INTERVAL 1 YEAR
QUALIFY a.period_begin = max(a.period_begin) OVER (PARTITION BY a.table_id)"""


def _full_feed_value(name: str, kind: str) -> str:
    text = f"nullif({name}, '')"
    if kind == "double":
        return f"CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast({text} AS DOUBLE) END"
    return {"int": _int_text, "date": _lenient_date, "timestamp_ntz": _ts_text}.get(kind, str)(text)


LOAD_FULL_FEED = "SELECT " + ", ".join(
    f"{_full_feed_value(f.name, f.dataType.simpleString())} AS {f.name}" for f in TYPED_FEED_SCHEMA.fields
) + " FROM market_feed"

VALIDATE_NAMED_FILE = f"""
SELECT * FROM ({VALIDATE_STAGE}) WHERE path = (
  SELECT path FROM staged_files
  WHERE path LIKE '%.parquet' AND len(list_filter(file_schema, lambda x: lower(x.name) = 'period_begin' AND x.type = 'timestamp')) > 0
  ORDER BY modified_at DESC, path DESC LIMIT 1)"""

LOAD_WHOLE_SNAPSHOTS = f"""
WITH {_stage_sql(False)}
SELECT regexp_replace(path, '/[^/]*$', '') AS snapshot, count(*) AS files,
       coalesce(list(path ORDER BY path) FILTER (WHERE errors > 0), []) AS failing_files,
       CASE WHEN max(errors) > 0 THEN 0 ELSE sum(rows_staged) END AS rows_loaded
FROM status WHERE selected GROUP BY 1"""

RECOVER_SKIPPED_FILES = f"""
WITH {_stage_sql(False)}
SELECT {_ALL} FROM conformed WHERE file_id IN (
  SELECT s.file_id FROM status s JOIN staged_files f USING (file_id)
  WHERE selected AND errors > 0 AND len(list_distinct(list_transform(f.file_schema, lambda x: lower(x.name)))) = len(f.file_schema))"""
