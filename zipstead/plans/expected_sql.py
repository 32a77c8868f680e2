"""DuckDB SQL stating the expected result of each exact job.

The raw sources are views under their own names.  The statements follow
the simplest literal shape of each job (separate aggregates joined back,
chained outer joins, window-numbered first rows) so that they check the
Spark plans' rewrites rather than repeat them.  File order of the listings
view is its scan order.
"""

from __future__ import annotations

_NUM = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _n(c: str) -> str:
    return _NUM.format(c=c)


FIRST_TRACT_MAPPING = """
SELECT GEOID_TRACT_20, GEOID_TRACT_10, line_no FROM (
  SELECT GEOID_TRACT_20, GEOID_TRACT_10, line_no,
         row_number() OVER (PARTITION BY GEOID_TRACT_20 ORDER BY line_no) AS rn
  FROM tract_relationship) WHERE rn = 1
"""

FIRST_ZIP_PER_TRACT = """
SELECT tract, zip, tot_ratio, line_no FROM (
  SELECT tract, zip, tot_ratio, line_no,
         row_number() OVER (PARTITION BY tract ORDER BY line_no) AS rn
  FROM tract_zip_crosswalk) WHERE rn = 1
"""

TRACT20_TO_ZIP = f"""
SELECT r.GEOID_TRACT_20, r.GEOID_TRACT_10, c.zip
FROM ({FIRST_TRACT_MAPPING}) r JOIN ({FIRST_ZIP_PER_TRACT}) c ON r.GEOID_TRACT_10 = c.tract
WHERE r.GEOID_TRACT_10 IS NOT NULL AND c.zip IS NOT NULL
"""

APPRAISAL_ZIP_LONG = f"""
SELECT a.SERIESID, a.PURPOSE, a.YEAR, a.VALUE, m.GEOID_TRACT_10, m.GEOID_TRACT_20, m.zip
FROM appraisal_stats a JOIN ({TRACT20_TO_ZIP}) m ON a.TRACT = m.GEOID_TRACT_20
WHERE a.VALUE IS NOT NULL AND NOT isnan(a.VALUE)
  AND a.SERIESID IN ('COUNT', 'MEDIAN', 'P25', 'P75', 'MEAN')
"""


def _series_tables(source: str, keys: str, purpose_filter: str) -> str:
    parts = [
        ("cnt", "COUNT", "sum", "VALUE_count"),
        ("mean_t", "MEAN", "avg", "VALUE_mean"),
        ("median_t", "MEDIAN", "avg", "VALUE_median"),
        ("p25_t", "P25", "avg", "VALUE_p25"),
        ("p75_t", "P75", "avg", "VALUE_p75"),
    ]
    return ",\n".join(
        f"{t} AS (SELECT {keys}, {fn}(VALUE) AS {out} FROM ({source}) WHERE SERIESID = '{code}'{purpose_filter} GROUP BY ALL)"
        for t, code, fn, out in parts
    )


def _pivot(source: str, keys: list[str], purpose_filter: str) -> str:
    k = ", ".join(keys)
    using = ", ".join(keys)
    return f"""
WITH {_series_tables(source, k, purpose_filter)}
SELECT {", ".join("cnt." + x for x in keys)}, VALUE_count, VALUE_mean, VALUE_median, VALUE_p25, VALUE_p75
FROM cnt LEFT JOIN mean_t USING ({using}) LEFT JOIN median_t USING ({using})
         LEFT JOIN p25_t USING ({using}) LEFT JOIN p75_t USING ({using})
"""


APPRAISAL_BY_ZIP_YEAR = _pivot(
    f"SELECT zip, YEAR AS year, SERIESID, PURPOSE, VALUE FROM ({APPRAISAL_ZIP_LONG}) WHERE YEAR IS NOT NULL",
    ["zip", "year"], " AND PURPOSE = 'Both'",
)

APPRAISAL_BY_ZIP_YEAR_PURPOSE = _pivot(
    f"SELECT zip, YEAR AS year, PURPOSE AS purpose, SERIESID, VALUE FROM ({APPRAISAL_ZIP_LONG}) WHERE YEAR IS NOT NULL",
    ["zip", "year", "purpose"], "",
)

APPRAISAL_PIVOT_BY_TRACT = _pivot(
    """SELECT TRACT, YEAR AS year, SERIESID, PURPOSE, VALUE FROM appraisal_stats
       WHERE VALUE IS NOT NULL AND NOT isnan(VALUE) AND YEAR IS NOT NULL""",
    ["TRACT", "year"], " AND PURPOSE = 'Both'",
)

_LISTING_MEASURES = [
    "median_listing_price", "average_listing_price", "active_listing_count", "median_days_on_market",
    "new_listing_count", "price_increased_count", "price_reduced_count", "pending_listing_count",
    "median_listing_price_per_square_foot", "median_square_feet", "total_listing_count",
    "pending_ratio", "quality_flag",
]

# Neither the last row nor, where that is a summary row, another one.
_NOT_SUMMARY = """_pos < (SELECT max(_pos) FROM numbered) AND (month_date_yyyymm IS DISTINCT FROM 'Total'
  OR (SELECT arg_max(coalesce(month_date_yyyymm, ''), _pos) FROM numbered) <> 'Total')"""

LISTING_ROWS_CLEAN = f"""
WITH numbered AS (SELECT *, row_number() OVER () AS _pos FROM listing_metrics)
SELECT CAST(postal_code AS BIGINT) AS zip,
       CAST(strptime(month_date_yyyymm, '%Y%m') AS DATE) AS month,
       {", ".join(f"{_n(c)} AS {c}" for c in _LISTING_MEASURES)}
FROM numbered WHERE {_NOT_SUMMARY}
"""

LISTINGS_BY_ZIP_YEAR = f"""
SELECT zip, year(month) AS year,
  avg(median_listing_price) AS median_list_price,
  avg(average_listing_price) AS avg_list_price,
  coalesce(sum(active_listing_count), 0) AS active_list_count,
  avg(median_days_on_market) AS median_DOM,
  coalesce(sum(new_listing_count), 0) AS new_list_count,
  coalesce(sum(price_increased_count), 0) AS price_increase_count,
  coalesce(sum(price_reduced_count), 0) AS price_reduced_count,
  coalesce(sum(pending_listing_count), 0) AS pending_list_count,
  avg(median_listing_price_per_square_foot) AS median_list_price_per_square_foot,
  avg(median_square_feet) AS median_square_feet,
  coalesce(sum(total_listing_count), 0) AS total_list_count,
  avg(pending_ratio) AS pending_ratio
FROM ({LISTING_ROWS_CLEAN}) GROUP BY 1, 2
"""

_TRACKER_MEASURES = [
    "median_sale_price", "median_list_price", "median_ppsf", "homes_sold",
    "pending_sales", "new_listings", "inventory", "avg_sale_to_list",
]

TRACKER_ROWS_CLEAN = f"""
SELECT CAST(split_part(region, ': ', 2) AS BIGINT) AS zip, CAST(period_end AS DATE) AS period_end,
       property_type, period_duration, {", ".join(f"{_n(c)} AS {c}" for c in _TRACKER_MEASURES)}
FROM market_tracker
"""

_SALES_AGGS = """
  avg(median_sale_price) AS median_sale_price, avg(median_list_price) AS median_list_price,
  avg(median_ppsf) AS median_ppsf, coalesce(sum(homes_sold), 0) AS homes_sold,
  coalesce(sum(pending_sales), 0) AS pending_sales, coalesce(sum(new_listings), 0) AS new_listings,
  coalesce(sum(inventory), 0) AS inventory, avg(avg_sale_to_list) AS avg_sale_to_list
"""

SALES_BY_ZIP_YEAR = f"SELECT zip, year(period_end) AS year, {_SALES_AGGS} FROM ({TRACKER_ROWS_CLEAN}) GROUP BY 1, 2"

SALES_BY_ZIP_TYPE_YEAR = f"""
SELECT zip, property_type, year(period_end) AS year, {_SALES_AGGS}
FROM ({TRACKER_ROWS_CLEAN}) GROUP BY 1, 2, 3
"""

SALES_BY_ZIP_DURATION_YEAR = f"""
SELECT zip, period_duration, year(period_end) AS year, {_SALES_AGGS}
FROM ({TRACKER_ROWS_CLEAN}) WHERE period_duration IS NOT NULL GROUP BY 1, 2, 3
"""

DISTINCT_TRACKER_ROWS = "SELECT DISTINCT * FROM market_tracker"

HOME_VALUES_LONG = """
SELECT RegionName AS zip, City AS city, Metro AS metro, CountyName AS county,
       CAST(strptime(substr(month, 6), '%Y_%m_%d') AS DATE) AS date, v AS zhvi_usd_dominated
FROM (UNPIVOT (SELECT * EXCLUDE (RegionID, SizeRank, RegionType, StateName, State) FROM home_value_index)
      ON COLUMNS('^zhvi_') INTO NAME month VALUE v)
WHERE v IS NOT NULL AND NOT isnan(v)
"""

HOME_VALUE_BY_ZIP_YEAR = f"""
SELECT zip, year(date) AS year, avg(zhvi_usd_dominated) AS zhvi_usd_dominated
FROM ({HOME_VALUES_LONG}) WHERE zip IS NOT NULL GROUP BY 1, 2
"""

ZIP_METRO_LOOKUP = """
WITH cells AS (
  SELECT RegionName, RegionID, SizeRank, City, Metro, CountyName,
         CAST(strptime(substr(month, 6), '%Y_%m_%d') AS DATE) AS date, v
  FROM (UNPIVOT (SELECT * EXCLUDE (RegionType, StateName, State) FROM home_value_index)
        ON COLUMNS('^zhvi_') INTO NAME month VALUE v)
  WHERE v IS NOT NULL AND NOT isnan(v) AND RegionName IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY RegionName ORDER BY SizeRank, RegionID, date) AS rn FROM cells)
SELECT RegionName AS zip, City AS city, Metro AS metro, CountyName AS county, date, v AS zhvi_usd_dominated
FROM ranked WHERE rn = 1
"""

US_POSTAL_CODES = """
SELECT CAST(postal_code AS BIGINT) AS zip, place_name AS city, admin_code1 AS state, latitude, longitude, accuracy
FROM postal_codes WHERE country_code = 'US'
"""

_FACT_SUFFIXED = {
    "a": ("_uad", APPRAISAL_BY_ZIP_YEAR,
          ["VALUE_count", "VALUE_mean", "VALUE_median", "VALUE_p25", "VALUE_p75"]),
    "s": ("_redfin", SALES_BY_ZIP_YEAR, _TRACKER_MEASURES),
    "l": ("_realtor", LISTINGS_BY_ZIP_YEAR,
          ["median_list_price", "avg_list_price", "active_list_count", "median_DOM", "new_list_count",
           "price_increase_count", "price_reduced_count", "pending_list_count",
           "median_list_price_per_square_foot", "median_square_feet", "total_list_count", "pending_ratio"]),
    "h": ("_zillow", HOME_VALUE_BY_ZIP_YEAR, ["zhvi_usd_dominated"]),
}

HOUSE_PRICE_TABLE = f"""
SELECT coalesce(a.zip, s.zip, l.zip, h.zip) AS zip, coalesce(a.year, s.year, l.year, h.year) AS year,
  {", ".join(f"{t}.{c} AS {c}{sfx}" for t, (sfx, _, cols) in _FACT_SUFFIXED.items() for c in cols)}
FROM ({APPRAISAL_BY_ZIP_YEAR}) a
FULL OUTER JOIN ({SALES_BY_ZIP_YEAR}) s ON a.zip = s.zip AND a.year = s.year
FULL OUTER JOIN ({LISTINGS_BY_ZIP_YEAR}) l
  ON coalesce(a.zip, s.zip) = l.zip AND coalesce(a.year, s.year) = l.year
FULL OUTER JOIN ({HOME_VALUE_BY_ZIP_YEAR}) h
  ON coalesce(a.zip, s.zip, l.zip) = h.zip AND coalesce(a.year, s.year, l.year) = h.year
"""

ZIPCODE_TABLE = f"""
SELECT p.zip, p.city, p.state, p.latitude, p.longitude, p.accuracy, m.metro, m.county
FROM ({US_POSTAL_CODES}) p LEFT JOIN ({ZIP_METRO_LOOKUP}) m ON p.zip = m.zip
"""

ZIPCODE_DIMENSION_UNIQUE = f"""
WITH z AS ({ZIPCODE_TABLE}),
p AS (SELECT zip, city, state, count(*) AS n FROM z GROUP BY zip, city, state),
r AS (SELECT *, row_number() OVER (PARTITION BY zip ORDER BY n DESC, city NULLS FIRST, state NULLS FIRST) AS rn,
             count(*) OVER (PARTITION BY zip) AS place_count FROM p),
c AS (SELECT zip, avg(latitude) AS latitude, avg(longitude) AS longitude, max(metro) AS metro, max(county) AS county
      FROM z GROUP BY zip)
SELECT r.zip, r.city, r.state, c.latitude, c.longitude, c.metro, c.county, r.place_count
FROM r JOIN c ON r.zip = c.zip WHERE r.rn = 1
"""

MANIFEST_TARGETS = """
SELECT entry_id, url, file_name, folder || '/' || file_name AS target_path FROM (
  SELECT entry_id, url, folder,
         coalesce(fname, split_part(string_split(url, '/')[-1], '?', 1)) AS file_name
  FROM source_manifest)
"""

MANIFEST_FILE_NAMES = f"SELECT entry_id, file_name, target_path FROM ({MANIFEST_TARGETS})"

PENDING_DOWNLOADS = f"""
SELECT entry_id, url, target_path FROM ({MANIFEST_TARGETS}) m
WHERE NOT EXISTS (SELECT 1 FROM landed_files f WHERE f.path = m.target_path)
"""

SOURCE_COVERAGE_BY_YEAR = f"""
SELECT year, count(*) AS zip_count, count(VALUE_count_uad) AS with_uad,
       count(homes_sold_redfin) AS with_redfin, count(active_list_count_realtor) AS with_realtor,
       count(zhvi_usd_dominated_zillow) AS with_zillow,
       count(*) FILTER (WHERE VALUE_count_uad IS NOT NULL AND homes_sold_redfin IS NOT NULL
                        AND active_list_count_realtor IS NOT NULL AND zhvi_usd_dominated_zillow IS NOT NULL) AS with_all
FROM ({HOUSE_PRICE_TABLE}) GROUP BY year
"""

STATE_YEAR_SALES_SUMMARY = f"""
SELECT p.state, s.year, count(*) AS zip_count, avg(s.median_sale_price) AS mean_median_sale_price,
       sum(s.homes_sold) AS total_homes_sold
FROM ({SALES_BY_ZIP_YEAR}) s
JOIN (SELECT DISTINCT zip, state FROM ({US_POSTAL_CODES}) WHERE state IS NOT NULL) p ON s.zip = p.zip
GROUP BY 1, 2
"""

METRO_YEAR_HOME_VALUE = f"""
SELECT m.metro, h.year, count(*) AS zip_count, avg(h.zhvi_usd_dominated) AS mean_zhvi
FROM ({HOME_VALUE_BY_ZIP_YEAR}) h JOIN ({ZIP_METRO_LOOKUP}) m ON h.zip = m.zip
WHERE m.metro IS NOT NULL GROUP BY 1, 2
"""

APPRAISAL_TO_INDEX_RATIO = f"""
SELECT zip, year, VALUE_mean_uad, zhvi_usd_dominated_zillow,
       VALUE_mean_uad / zhvi_usd_dominated_zillow AS appraisal_to_index
FROM ({HOUSE_PRICE_TABLE})
WHERE VALUE_mean_uad IS NOT NULL AND zhvi_usd_dominated_zillow IS NOT NULL AND zhvi_usd_dominated_zillow <> 0
"""

SALE_TO_LIST_GAP = f"""
SELECT zip, year, median_sale_price_redfin, median_list_price_realtor,
       median_sale_price_redfin / median_list_price_realtor AS sale_to_list
FROM ({HOUSE_PRICE_TABLE})
WHERE median_sale_price_redfin IS NOT NULL AND median_list_price_realtor IS NOT NULL
  AND median_list_price_realtor <> 0
"""

HOME_VALUE_YOY_CHANGE = f"""
SELECT c.zip, c.year, c.zhvi_usd_dominated AS zhvi, p.zhvi_usd_dominated AS prev_zhvi,
       CASE WHEN p.zhvi_usd_dominated <> 0 THEN c.zhvi_usd_dominated / p.zhvi_usd_dominated - 1 END AS yoy_change
FROM ({HOME_VALUE_BY_ZIP_YEAR}) c JOIN ({HOME_VALUE_BY_ZIP_YEAR}) p ON c.zip = p.zip AND p.year = c.year - 1
"""

TOP_APPRECIATING_ZIPS = f"""
WITH hv AS ({HOME_VALUE_BY_ZIP_YEAR}),
g AS (
  SELECT a.zip, a.zhvi_usd_dominated AS zhvi_2019, b.zhvi_usd_dominated AS zhvi_2024,
         b.zhvi_usd_dominated / a.zhvi_usd_dominated - 1 AS growth
  FROM hv a JOIN hv b ON a.zip = b.zip AND a.year = 2019 AND b.year = 2024
  WHERE a.zhvi_usd_dominated > 0)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY growth DESC, zip) AS BIGINT) AS rank, zip, zhvi_2019, zhvi_2024, growth
  FROM g) WHERE rank <= 20
"""

LATEST_PRICE_PER_ZIP = f"""
WITH hv AS ({HOME_VALUE_BY_ZIP_YEAR}),
l AS (SELECT zip, max(year) AS latest_year FROM hv GROUP BY zip)
SELECT l.zip, l.latest_year, hv.zhvi_usd_dominated, m.metro
FROM l JOIN hv ON hv.zip = l.zip AND hv.year = l.latest_year
LEFT JOIN ({ZIP_METRO_LOOKUP}) m ON m.zip = l.zip
"""

APPRAISAL_DROP_REPORT = f"""
WITH looked AS (
  SELECT a.*, r.GEOID_TRACT_10 AS t10, c.zip AS z
  FROM appraisal_stats a
  LEFT JOIN ({FIRST_TRACT_MAPPING}) r ON a.TRACT = r.GEOID_TRACT_20
  LEFT JOIN ({FIRST_ZIP_PER_TRACT}) c ON r.GEOID_TRACT_10 = c.tract),
s AS (
  SELECT count(*) AS s1,
    count(*) FILTER (WHERE VALUE IS NOT NULL AND NOT isnan(VALUE)) AS s2,
    count(*) FILTER (WHERE VALUE IS NOT NULL AND NOT isnan(VALUE) AND t10 IS NOT NULL) AS s3,
    count(*) FILTER (WHERE VALUE IS NOT NULL AND NOT isnan(VALUE) AND t10 IS NOT NULL AND z IS NOT NULL) AS s4,
    count(*) FILTER (WHERE VALUE IS NOT NULL AND NOT isnan(VALUE) AND t10 IS NOT NULL AND z IS NOT NULL
                     AND SERIESID IN ('COUNT', 'MEAN', 'MEDIAN', 'P25', 'P75')) AS s5,
    count(*) FILTER (WHERE VALUE IS NOT NULL AND NOT isnan(VALUE) AND t10 IS NOT NULL AND z IS NOT NULL
                     AND SERIESID IN ('COUNT', 'MEAN', 'MEDIAN', 'P25', 'P75') AND PURPOSE = 'Both') AS s6,
    count(*) FILTER (WHERE VALUE IS NOT NULL AND NOT isnan(VALUE) AND t10 IS NOT NULL AND z IS NOT NULL
                     AND SERIESID IN ('COUNT', 'MEAN', 'MEDIAN', 'P25', 'P75') AND PURPOSE = 'Both'
                     AND YEAR IS NOT NULL) AS s7
  FROM looked)
SELECT 1::BIGINT AS stage_order, 'input' AS stage, s1 AS row_count FROM s
UNION ALL SELECT 2, 'value_present', s2 FROM s
UNION ALL SELECT 3, 'tract_mapped', s3 FROM s
UNION ALL SELECT 4, 'zip_mapped', s4 FROM s
UNION ALL SELECT 5, 'series_kept', s5 FROM s
UNION ALL SELECT 6, 'purpose_kept', s6 FROM s
UNION ALL SELECT 7, 'year_present', s7 FROM s
"""


def _fanout(name: str, table: str, key: str, target: str) -> str:
    return f"""
SELECT '{name}' AS crosswalk,
  (SELECT count(*) FROM {table}) AS row_count,
  (SELECT count(DISTINCT {key}) FROM {table}) AS key_count,
  (SELECT count(*) FROM (SELECT {key} FROM {table} GROUP BY {key} HAVING count(DISTINCT {target}) >= 2)) AS multi_target_keys,
  (SELECT count(*) FROM (SELECT {target}, row_number() OVER (PARTITION BY {key} ORDER BY line_no) AS rn FROM {table})
   WHERE rn = 1 AND {target} IS NULL) AS first_null_keys
"""


CROSSWALK_FANOUT_REPORT = (
    _fanout("tract_relationship", "tract_relationship", "GEOID_TRACT_20", "GEOID_TRACT_10")
    + " UNION ALL "
    + _fanout("tract_zip_crosswalk", "tract_zip_crosswalk", "tract", "zip")
)

REPEATED_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"
    for t in ["appraisal_stats", "tract_relationship", "tract_zip_crosswalk", "listing_metrics",
              "market_tracker", "home_value_index", "postal_codes"]
)

SOURCE_KEY_VALIDATION = """
WITH numbered AS (SELECT *, row_number() OVER () AS _pos FROM listing_metrics),
lm AS (SELECT * FROM numbered WHERE """ + _NOT_SUMMARY + """),
us AS (SELECT * FROM postal_codes WHERE country_code = 'US')
SELECT 'listing_metrics' AS table_name, 'postal_code_format' AS check_name,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(postal_code, '[0-9]{5}'), false)) AS failing_rows,
       count(*) AS checked_rows FROM lm
UNION ALL SELECT 'listing_metrics', 'month_format',
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(month_date_yyyymm, '[0-9]{4}(0[1-9]|1[0-2])'), false)),
       count(*) FROM lm
UNION ALL SELECT 'market_tracker', 'region_format',
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(region, 'Zip Code: [0-9]{5}'), false)), count(*)
       FROM market_tracker
UNION ALL SELECT 'market_tracker', 'period_end_format',
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(period_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                          AND try_strptime(period_end, '%Y-%m-%d') IS NOT NULL, false)),
       count(*) FROM market_tracker
UNION ALL SELECT 'postal_codes', 'us_postal_code_format',
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(postal_code, '[0-9]{5}'), false)), count(*) FROM us
UNION ALL SELECT 'appraisal_stats', 'year_missing', count(*) FILTER (WHERE YEAR IS NULL), count(*) FROM appraisal_stats
UNION ALL SELECT 'appraisal_stats', 'value_missing', count(*) FILTER (WHERE VALUE IS NULL OR isnan(VALUE)), count(*)
       FROM appraisal_stats
UNION ALL SELECT 'tract_relationship', 'target_missing', count(*) FILTER (WHERE GEOID_TRACT_10 IS NULL), count(*)
       FROM tract_relationship
UNION ALL SELECT 'tract_zip_crosswalk', 'zip_missing', count(*) FILTER (WHERE zip IS NULL), count(*)
       FROM tract_zip_crosswalk
"""

TRACKER_UPDATE_LAG_BY_YEAR = """
WITH r AS (
  SELECT year(CAST(period_end AS DATE)) AS year,
         CAST(date_diff('day', CAST(period_end AS DATE), CAST(timezone('UTC', last_updated) AS DATE)) AS BIGINT) AS lag_days
  FROM market_tracker)
SELECT year, count(*) AS row_count, avg(lag_days) AS mean_lag_days, max(lag_days) AS max_lag_days,
       count(*) FILTER (WHERE lag_days > 180) AS late_rows
FROM r GROUP BY year
"""

HOME_VALUE_GAP_REPORT = """
WITH cells AS (
  SELECT RegionID, CAST(strptime(substr(month, 6), '%Y_%m_%d') AS DATE) AS date, v
  FROM (SELECT RegionID, COLUMNS('^zhvi_') FROM home_value_index)
       UNPIVOT INCLUDE NULLS (v FOR month IN (COLUMNS('^zhvi_')))),
months AS (SELECT DISTINCT date FROM cells),
span AS (
  SELECT RegionID, min(date) FILTER (WHERE v IS NOT NULL AND NOT isnan(v)) AS first_date,
         max(date) FILTER (WHERE v IS NOT NULL AND NOT isnan(v)) AS last_date,
         count(*) FILTER (WHERE v IS NOT NULL AND NOT isnan(v)) AS observed_months
  FROM cells GROUP BY RegionID)
SELECT h.RegionID, h.RegionName AS zip, s.first_date, s.last_date, s.observed_months,
       CASE WHEN s.first_date IS NULL THEN 0 ELSE
         (SELECT count(*) FROM months m WHERE m.date > s.first_date AND m.date < s.last_date)
         - greatest(s.observed_months - 2, 0) END AS gap_months
FROM home_value_index h JOIN span s ON h.RegionID = s.RegionID
"""

APPRAISAL_BY_ZIP_YEAR_WEIGHTED = f"""
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tract, zip ORDER BY line_no) AS rn FROM tract_zip_crosswalk)
           WHERE rn = 1 AND zip IS NOT NULL AND NOT isnan(res_ratio) AND res_ratio > 0),
s AS (SELECT tract, zip, res_ratio / sum(res_ratio) OVER (PARTITION BY tract) AS w FROM c),
v AS (SELECT s.zip, a.YEAR AS year, a.SERIESID AS series, a.VALUE AS v, s.w
      FROM appraisal_stats a JOIN ({FIRST_TRACT_MAPPING}) r ON a.TRACT = r.GEOID_TRACT_20 JOIN s ON r.GEOID_TRACT_10 = s.tract
      WHERE a.PURPOSE = 'Both' AND a.YEAR IS NOT NULL AND a.VALUE IS NOT NULL AND NOT isnan(a.VALUE))
SELECT zip, year, sum(v * w) FILTER (series = 'COUNT') AS VALUE_count,
       {", ".join(f"sum(v * w) FILTER (series = '{s}') / sum(w) FILTER (series = '{s}') AS VALUE_{s.lower()}" for s in ("MEAN", "MEDIAN", "P25", "P75"))}
FROM v GROUP BY zip, year HAVING count(*) FILTER (series = 'COUNT') > 0
"""

_MONTHLY_VALUES = f"""
SELECT zip, date, avg(zhvi_usd_dominated) AS v FROM ({HOME_VALUES_LONG})
WHERE zhvi_usd_dominated > 0 AND zip IS NOT NULL GROUP BY zip, date
"""

HOME_VALUE_WORST_FALL = f"""
WITH m AS ({_MONTHLY_VALUES}),
f AS (SELECT a.zip, a.date AS p, b.date AS t, a.v AS level, 1 - b.v / a.v AS fall
      FROM m a JOIN m b ON a.zip = b.zip AND a.date < b.date AND b.v < a.v),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY zip ORDER BY fall DESC, p, t) AS rn FROM f) WHERE rn = 1)
SELECT m.zip, coalesce(max(w.fall), 0) AS fall, max(w.p) AS peak_month, max(w.t) AS trough_month,
       min(m.date) FILTER (m.date > w.t AND m.v >= w.level) AS recovered_month
FROM m LEFT JOIN w ON m.zip = w.zip GROUP BY m.zip
"""

METRO_HOME_PRICE_INDEX = f"""
WITH m AS ({_MONTHLY_VALUES}),
d AS (SELECT DISTINCT CAST(strptime(substr(column_name, 6), '%Y_%m_%d') AS DATE) AS date
      FROM (DESCRIBE home_value_index) WHERE column_name LIKE 'zhvi_%'),
g AS (SELECT z.zip, d.date, last_value(m.v IGNORE NULLS) OVER (PARTITION BY z.zip ORDER BY d.date) AS v
      FROM (SELECT DISTINCT zip FROM m) z CROSS JOIN d LEFT JOIN m ON m.zip = z.zip AND m.date = d.date),
c AS (SELECT *, lag(v) OVER (PARTITION BY zip ORDER BY date) AS p FROM g),
s AS (SELECT l.metro, c.date AS month, count(*) AS zip_count, sum(c.v) FILTER (c.p IS NOT NULL) / sum(c.p) AS step
      FROM c JOIN ({ZIP_METRO_LOOKUP}) l ON l.zip = c.zip WHERE c.v IS NOT NULL AND l.metro IS NOT NULL GROUP BY 1, 2)
SELECT metro, month, zip_count, 100 * product(coalesce(step, 1)) OVER (PARTITION BY metro ORDER BY month) AS price_index FROM s
"""

HOME_VALUE_FILLED_BY_NEIGHBOURS = f"""
WITH h AS ({HOME_VALUE_BY_ZIP_YEAR}),
p AS (SELECT zip, avg(latitude) FILTER (ok) AS lat, avg(longitude) FILTER (ok) AS lon
      FROM (SELECT *, coalesce(NOT isnan(latitude) AND NOT isnan(longitude), false) AS ok FROM ({US_POSTAL_CODES})) GROUP BY zip),
r AS (SELECT p.*, y.year, h.zhvi_usd_dominated AS v FROM p CROSS JOIN (SELECT DISTINCT year FROM h) y
      LEFT JOIN h ON h.zip = p.zip AND h.year = y.year),
n AS (SELECT a.zip, a.year, b.v, row_number() OVER (PARTITION BY a.zip, a.year ORDER BY
        pow(sin(radians(a.lat - b.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2), b.zip) AS rn
      FROM r a JOIN r b ON a.year = b.year WHERE a.v IS NULL AND b.v IS NOT NULL AND a.lat IS NOT NULL AND b.lat IS NOT NULL),
f AS (SELECT zip, year, avg(v) AS v, count(*) AS n FROM n WHERE rn <= 5 GROUP BY zip, year)
SELECT r.zip, r.year, coalesce(r.v, f.v) AS home_value, coalesce(f.n, 0) AS neighbour_count
FROM r LEFT JOIN f ON r.zip = f.zip AND r.year = f.year
"""

SALES_REVISION_AFTER_YEAR_END = f"""
WITH t AS (SELECT CAST(split_part(region, ': ', 2) AS BIGINT) AS zip, year(CAST(period_end AS DATE)) AS year,
                  {_n("homes_sold")} AS h, {_n("median_sale_price")} AS p,
                  last_updated AT TIME ZONE 'UTC' < make_date(year(CAST(period_end AS DATE)) + 1, 1, 1) AS early
           FROM market_tracker)
SELECT zip, year, CASE WHEN count(*) FILTER (early) > 0 THEN coalesce(sum(h) FILTER (early), 0) END AS homes_sold_at_close,
       coalesce(sum(h), 0) AS homes_sold_final, avg(p) FILTER (early) AS median_sale_price_at_close,
       avg(p) AS median_sale_price_final, count(*) FILTER (NOT early) AS late_rows
FROM t GROUP BY zip, year
"""

PRICE_SOURCE_AGREEMENT = f"""
WITH p AS (SELECT zip, year, unnest([1, 2, 3, 4]) AS o, unnest(['appraisal', 'sale', 'listing', 'index']) AS source,
                  unnest([VALUE_median_uad, median_sale_price_redfin, median_list_price_realtor, zhvi_usd_dominated_zillow]) AS price
           FROM ({HOUSE_PRICE_TABLE})),
b AS (SELECT a.year, a.source AS source_a, b.source AS source_b, a.price AS pa, b.price AS pb
      FROM p a JOIN p b ON a.zip = b.zip AND a.year = b.year AND a.o < b.o WHERE a.price IS NOT NULL AND b.price IS NOT NULL),
r AS (SELECT year, source_a, source_b,
        rank() OVER (PARTITION BY year, source_a, source_b ORDER BY pa) + (count(*) OVER (PARTITION BY year, source_a, source_b, pa) - 1) / 2 AS ra,
        rank() OVER (PARTITION BY year, source_a, source_b ORDER BY pb) + (count(*) OVER (PARTITION BY year, source_a, source_b, pb) - 1) / 2 AS rb
      FROM b)
SELECT year, source_a, source_b, count(*) AS zip_count,
       CASE WHEN count(*) >= 3 AND min(ra) < max(ra) AND min(rb) < max(rb) THEN corr(ra, rb) END AS rank_correlation
FROM r GROUP BY 1, 2, 3
"""

MERGE_LISTING_DELIVERIES = f"""
WITH n AS (SELECT *, max(line_no) OVER (PARTITION BY file_name) AS last_line FROM listing_deliveries),
k AS (SELECT *, row_number() OVER (PARTITION BY postal_code, month_date_yyyymm ORDER BY delivered_at DESC, line_no DESC) AS rn
      FROM n WHERE line_no < last_line AND regexp_full_match(postal_code, '[0-9]{{5}}')
        AND regexp_full_match(month_date_yyyymm, '[0-9]{{4}}(0[1-9]|1[0-2])'))
SELECT CAST(postal_code AS BIGINT) AS zip, CAST(strptime(month_date_yyyymm, '%Y%m') AS DATE) AS month, file_name, line_no,
       {", ".join(f"{_n(c)} AS {c}" for c in _LISTING_MEASURES)}
FROM k WHERE rn = 1
"""

BY_JOB = {
    "appraisal_by_zip_year_weighted": APPRAISAL_BY_ZIP_YEAR_WEIGHTED,
    "home_value_worst_fall": HOME_VALUE_WORST_FALL,
    "metro_home_price_index": METRO_HOME_PRICE_INDEX,
    "home_value_filled_by_neighbours": HOME_VALUE_FILLED_BY_NEIGHBOURS,
    "sales_revision_after_year_end": SALES_REVISION_AFTER_YEAR_END,
    "price_source_agreement": PRICE_SOURCE_AGREEMENT,
    "appraisal_by_zip_year": APPRAISAL_BY_ZIP_YEAR,
    "listings_by_zip_year": LISTINGS_BY_ZIP_YEAR,
    "sales_by_zip_year": SALES_BY_ZIP_YEAR,
    "home_value_by_zip_year": HOME_VALUE_BY_ZIP_YEAR,
    "zip_metro_lookup": ZIP_METRO_LOOKUP,
    "us_postal_codes": US_POSTAL_CODES,
    "house_price_table": HOUSE_PRICE_TABLE,
    "zipcode_table": ZIPCODE_TABLE,
    "first_tract_mapping": FIRST_TRACT_MAPPING,
    "first_zip_per_tract": FIRST_ZIP_PER_TRACT,
    "tract20_to_zip": TRACT20_TO_ZIP,
    "appraisal_zip_long": APPRAISAL_ZIP_LONG,
    "appraisal_pivot_by_tract": APPRAISAL_PIVOT_BY_TRACT,
    "appraisal_by_zip_year_purpose": APPRAISAL_BY_ZIP_YEAR_PURPOSE,
    "home_values_long": HOME_VALUES_LONG,
    "listing_rows_clean": LISTING_ROWS_CLEAN,
    "tracker_rows_clean": TRACKER_ROWS_CLEAN,
    "distinct_tracker_rows": DISTINCT_TRACKER_ROWS,
    "sales_by_zip_type_year": SALES_BY_ZIP_TYPE_YEAR,
    "sales_by_zip_duration_year": SALES_BY_ZIP_DURATION_YEAR,
    "zipcode_dimension_unique": ZIPCODE_DIMENSION_UNIQUE,
    "manifest_file_names": MANIFEST_FILE_NAMES,
    "pending_downloads": PENDING_DOWNLOADS,
    "source_coverage_by_year": SOURCE_COVERAGE_BY_YEAR,
    "state_year_sales_summary": STATE_YEAR_SALES_SUMMARY,
    "metro_year_home_value": METRO_YEAR_HOME_VALUE,
    "appraisal_to_index_ratio": APPRAISAL_TO_INDEX_RATIO,
    "sale_to_list_gap": SALE_TO_LIST_GAP,
    "home_value_yoy_change": HOME_VALUE_YOY_CHANGE,
    "top_appreciating_zips": TOP_APPRECIATING_ZIPS,
    "latest_price_per_zip": LATEST_PRICE_PER_ZIP,
    "appraisal_drop_report": APPRAISAL_DROP_REPORT,
    "crosswalk_fanout_report": CROSSWALK_FANOUT_REPORT,
    "repeated_row_counts": REPEATED_ROW_COUNTS,
    "source_key_validation": SOURCE_KEY_VALIDATION,
    "tracker_update_lag_by_year": TRACKER_UPDATE_LAG_BY_YEAR,
    "home_value_gap_report": HOME_VALUE_GAP_REPORT,
}

# --- single pipeline steps ----------------------------------------------------

STEP_SELECT_COLUMNS = "SELECT month_date_yyyymm, postal_code, " + ", ".join(_LISTING_MEASURES) + " FROM listing_metrics"

STEP_EXCLUDE_COLUMNS = "SELECT * EXCLUDE (RegionID, SizeRank, StateName, State, RegionType) FROM home_value_index"

STEP_RENAME_COLUMNS = """
SELECT postal_code AS zip, place_name AS city, admin_code1 AS state, latitude, longitude, accuracy
FROM postal_codes WHERE country_code = 'US'
"""

STEP_DROP_NULLS = """
SELECT SERIESID, SERIES, PURPOSE, TRACT, YEAR, VALUE, SUPPRESSED, GEOLEVEL
FROM appraisal_stats WHERE VALUE IS NOT NULL AND NOT isnan(VALUE)
"""

STEP_FILTER_IN = "SELECT * FROM appraisal_stats WHERE SERIESID IN ('COUNT', 'MEAN', 'MEDIAN', 'P25', 'P75')"

STEP_FILTER_EQUALS = "SELECT * FROM appraisal_stats WHERE PURPOSE = 'Both' AND SERIESID = 'COUNT'"

STEP_DROP_FOOTER = f"""
WITH numbered AS (SELECT *, row_number() OVER () AS _pos FROM listing_metrics)
SELECT month_date_yyyymm, postal_code, zip_name, {", ".join(_LISTING_MEASURES)}
FROM numbered WHERE {_NOT_SUMMARY}
"""

STEP_CROSSWALK = f"""
SELECT a.SERIESID, a.PURPOSE, a.TRACT, a.YEAR, a.VALUE, r.GEOID_TRACT_10
FROM appraisal_stats a JOIN ({FIRST_TRACT_MAPPING}) r ON a.TRACT = r.GEOID_TRACT_20
WHERE r.GEOID_TRACT_10 IS NOT NULL
"""

_BOTH_SERIES = f"SELECT zip, YEAR AS year, SERIESID, VALUE FROM ({APPRAISAL_ZIP_LONG}) WHERE PURPOSE = 'Both'"

STEP_GROUP_SUM = f"""
SELECT zip, year, coalesce(sum(VALUE), 0) AS VALUE_count FROM ({_BOTH_SERIES})
WHERE SERIESID = 'COUNT' AND zip IS NOT NULL AND year IS NOT NULL GROUP BY zip, year
"""

STEP_GROUP_MEAN = f"""
SELECT zip, year, avg(VALUE) AS VALUE_mean FROM ({_BOTH_SERIES})
WHERE SERIESID = 'MEAN' AND zip IS NOT NULL AND year IS NOT NULL GROUP BY zip, year
"""

STEP_SUFFIX_COLUMNS = f"SELECT zip, year, " + ", ".join(f"{c} AS {c}_redfin" for c in _TRACKER_MEASURES) + f" FROM ({SALES_BY_ZIP_YEAR})"

STEP_GROUP_MEAN_NUMERIC = f"""
SELECT zip, year(date) AS year, avg(zhvi_usd_dominated) AS zhvi_usd_dominated
FROM ({HOME_VALUES_LONG}) WHERE zip IS NOT NULL GROUP BY 1, 2
"""

BY_STEP = {
    "select_columns": STEP_SELECT_COLUMNS,
    "exclude_columns": STEP_EXCLUDE_COLUMNS,
    "rename_columns": STEP_RENAME_COLUMNS,
    "drop_nulls": STEP_DROP_NULLS,
    "filter_in": STEP_FILTER_IN,
    "filter_equals": STEP_FILTER_EQUALS,
    "drop_footer": STEP_DROP_FOOTER,
    "crosswalk": STEP_CROSSWALK,
    "group_sum": STEP_GROUP_SUM,
    "group_mean": STEP_GROUP_MEAN,
    "left_join_all": APPRAISAL_BY_ZIP_YEAR,
    "harmonize_keys": LISTINGS_BY_ZIP_YEAR,
    "suffix_columns": STEP_SUFFIX_COLUMNS,
    "group_mean_numeric": STEP_GROUP_MEAN_NUMERIC,
    "sort_by_keys": HOUSE_PRICE_TABLE,
}

#: Jobs of :mod:`zipstead.runs`.
BY_RUN = {
    "house_price_table_with_quarantine": HOUSE_PRICE_TABLE,
    "merge_listing_deliveries": MERGE_LISTING_DELIVERIES,
    "source_key_validation": BY_JOB["source_key_validation"],
}
