"""DuckDB reference SQL for the jobs, over the tables registered as views under their names.

Each statement restates a job's result from its definition, independently of the Spark code:
lineage from the path, strict parsing of the bar start, the survivor rule, the indicator
formulas and so on. ``QUERIES`` maps job names to statements.
"""

# Ticker and interval from the path: the named layout first, then partition folders.
_NAMED = r"'/([A-Z0-9]{3,6})/(1[dm])/'"
_FOLDER = r"'(?:^|/)ticker=([A-Z0-9]{3,6})/interval=(1[dm])/'"
# A bar start: a date, optionally a space and a 24-hour time.
_BAR_TIME = r"'^\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$'"


def _lineage(group: int) -> str:
    return (
        f"CASE WHEN regexp_matches(file_path, {_NAMED}) "
        f"THEN regexp_extract(file_path, {_NAMED}, {group}) "
        f"ELSE nullif(regexp_extract(file_path, {_FOLDER}, {group}), '') END"
    )


TYPED_ALL_CTE = f"""
trimmed AS (
    SELECT *, regexp_replace(begin, '^\\s+|\\s+$', '', 'g') AS b FROM raw_candles
),
typed_all AS (
    SELECT
        file_path,
        file_path LIKE '%.json' AS is_json,
        {_lineage(1)} AS ticker,
        {_lineage(2)} AS "interval",
        CASE WHEN regexp_matches(b, {_BAR_TIME}) THEN
            CASE WHEN length(b) = 10 THEN try_strptime(b, '%Y-%m-%d')
                 ELSE try_strptime(b, '%Y-%m-%d %H:%M:%S') END
        END::TIMESTAMP AS ts,
        open, high, low, close, volume
    FROM trimmed
),
typed AS (
    SELECT ticker, "interval", ts, open, high, low, close, volume FROM typed_all WHERE is_json
)"""

SILVER_CTE = (
    TYPED_ALL_CTE
    + """,
usable AS (
    SELECT * FROM typed
    WHERE ticker IS NOT NULL AND "interval" IS NOT NULL AND ts IS NOT NULL
      AND close IS NOT NULL AND NOT isnan(close)
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY ticker, "interval", ts
        ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST, high DESC NULLS LAST,
                 low DESC NULLS LAST, open DESC NULLS LAST) AS rn
    FROM usable
),
silver AS (
    SELECT ticker, "interval", ts, open, high, low, close, volume FROM ranked WHERE rn = 1
)"""
)

GOLD_CTE = (
    SILVER_CTE
    + """,
changes AS (
    SELECT *, close - lag(close) OVER (PARTITION BY ticker, "interval" ORDER BY ts) AS change
    FROM silver
),
gains AS (
    SELECT *, CASE WHEN change > 0 THEN change ELSE 0 END AS gain,
              CASE WHEN change < 0 THEN -change ELSE 0 END AS loss
    FROM changes
),
indicators AS (
    SELECT *,
        avg(close) OVER (PARTITION BY ticker, "interval" ORDER BY ts
                         ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sma_20,
        avg(gain) OVER (PARTITION BY ticker, "interval" ORDER BY ts
                        ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS avg_gain,
        avg(loss) OVER (PARTITION BY ticker, "interval" ORDER BY ts
                        ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS avg_loss
    FROM gains
),
gold AS (
    SELECT ticker, "interval", ts, open, high, low, close, volume, sma_20,
        coalesce(CASE WHEN avg_loss = 0 THEN 100.0
                      ELSE 100.0 - 100.0 / (1.0 + avg_gain / avg_loss) END, 50.0) AS rsi_14,
        TIMESTAMP '2025-01-10 00:00:00' AS created_at
    FROM indicators
)"""
)

METRICS = 'ticker, "interval", ts, open, high, low, close, volume, sma_20, rsi_14'
SILVER_COLS = 'ticker, "interval", ts, open, high, low, close, volume'


def newest_slice_cte(limit: int) -> str:
    return f""",
newest AS (
    SELECT {METRICS},
        row_number() OVER (PARTITION BY ticker, "interval" ORDER BY ts DESC) AS rank_desc
    FROM gold
),
slice AS (SELECT {METRICS} FROM newest WHERE rank_desc <= {limit})"""


FEATURES_CTE = (
    GOLD_CTE
    + newest_slice_cte(5000)
    + """,
features AS (
    SELECT *, high - low AS volatility,
        CASE WHEN prev_close <> 0 THEN (close / prev_close - 1.0) * 100.0 END AS price_change
    FROM (SELECT *, lag(close) OVER (PARTITION BY ticker, "interval" ORDER BY ts) AS prev_close
          FROM slice)
)"""
)

FEATURE_COLS = METRICS + ", volatility, price_change"

CAST_CANDLES_SQL = f"WITH {TYPED_ALL_CTE} SELECT * FROM typed"

DROP_INCOMPLETE_SQL = f"WITH {SILVER_CTE} SELECT {SILVER_COLS} FROM usable"

SILVER_SQL = f"WITH {SILVER_CTE} SELECT * FROM silver"

FILTER_TICKERS_SQL = f"WITH {SILVER_CTE} SELECT * FROM silver WHERE ticker IN ('ZRVK', '0007')"

SCAN_SILVER_SQL = f"WITH {SILVER_CTE} SELECT * FROM silver WHERE ticker IN ('0007')"

PATH_LINEAGE_SQL = f"""
SELECT DISTINCT file_path, {_lineage(1)} AS ticker, {_lineage(2)} AS "interval"
FROM raw_candles WHERE file_path LIKE '%.json'
"""

BRONZE_REJECT_REPORT_SQL = f"""
WITH {TYPED_ALL_CTE},
staged AS (
    SELECT *, CASE
        WHEN NOT is_json THEN 'not_json'
        WHEN ticker IS NULL OR "interval" IS NULL THEN 'bad_path'
        WHEN ts IS NULL THEN 'bad_time'
        WHEN close IS NULL OR isnan(close) THEN 'no_close'
        ELSE 'candidate' END AS stage
    FROM typed_all
),
labelled AS (
    SELECT CASE WHEN stage <> 'candidate' THEN stage
                WHEN row_number() OVER (PARTITION BY stage, ticker, "interval", ts) = 1 THEN 'kept'
                ELSE 'duplicate' END AS reason
    FROM staged
),
reasons(reason) AS (VALUES ('not_json'), ('bad_path'), ('bad_time'), ('no_close'), ('duplicate'), ('kept'))
SELECT r.reason, count(l.reason)::BIGINT AS "rows"
FROM reasons r LEFT JOIN labelled l USING (reason)
GROUP BY r.reason
"""

CHECK_GOLD_KEYS_SQL = f"""
WITH {TYPED_ALL_CTE}
SELECT ticker, "interval", ts, count(*)::BIGINT AS "rows",
    CASE WHEN ticker IS NULL OR "interval" IS NULL OR ts IS NULL THEN 'null_key' ELSE 'repeated' END
        AS problem
FROM typed
GROUP BY ticker, "interval", ts
HAVING ticker IS NULL OR "interval" IS NULL OR ts IS NULL OR count(*) > 1
"""

SERIES_COVERAGE_SQL = f"""
WITH {SILVER_CTE}
SELECT ticker, "interval", count(*)::BIGINT AS bars, min(ts) AS first_ts, max(ts) AS last_ts,
    count(DISTINCT CAST(ts AS DATE))::BIGINT AS days
FROM silver GROUP BY ticker, "interval"
"""

SMA_20_SQL = f'WITH {GOLD_CTE} SELECT ticker, "interval", ts, close, sma_20 FROM indicators'

PRICE_GAIN_LOSS_SQL = (
    f'WITH {GOLD_CTE} SELECT ticker, "interval", ts, close, change, gain::DOUBLE AS gain, '
    "loss::DOUBLE AS loss FROM gains"
)

AVG_GAIN_LOSS_14_SQL = f'WITH {GOLD_CTE} SELECT ticker, "interval", ts, avg_gain, avg_loss FROM indicators'

RSI_14_SQL = f'WITH {GOLD_CTE} SELECT ticker, "interval", ts, close, rsi_14 FROM gold'

GOLD_SQL = f"WITH {GOLD_CTE} SELECT * FROM gold"

PCT_CHANGE_SQL = f"""
WITH {GOLD_CTE}
SELECT ticker, "interval", ts, close,
    CASE WHEN prev_close <> 0 THEN (close / prev_close - 1.0) * 100.0 END AS price_change
FROM (SELECT *, lag(close) OVER (PARTITION BY ticker, "interval" ORDER BY ts) AS prev_close FROM gold)
"""

BAR_RANGE_SQL = f'WITH {GOLD_CTE} SELECT ticker, "interval", ts, high, low, high - low AS volatility FROM gold'

SELECT_SERIES_SQL = f"""
WITH {GOLD_CTE} SELECT {METRICS} FROM gold WHERE ticker = 'ZRVK' AND "interval" = '1d' ORDER BY ts
"""

LATEST_N_BARS_SQL = f"""
WITH {GOLD_CTE}
SELECT * FROM (SELECT {METRICS} FROM gold WHERE ticker = 'ZRVK' AND "interval" = '1d'
               ORDER BY ts DESC LIMIT 5000)
ORDER BY ts
"""

LATEST_N_BARS_ALL_SERIES_SQL = f"WITH {GOLD_CTE}{newest_slice_cte(1000)} SELECT * FROM slice"

NEWEST_5000_PER_SERIES_SQL = f"WITH {GOLD_CTE}{newest_slice_cte(5000)} SELECT * FROM slice"

LIST_TICKERS_SQL = f"WITH {GOLD_CTE} SELECT DISTINCT ticker FROM gold ORDER BY ticker"

FEATURE_PRESET_SQL = f"WITH {FEATURES_CTE} SELECT {FEATURE_COLS} FROM features"

PREVIEW_ROWS_SQL = f"""
WITH {FEATURES_CTE}
SELECT {FEATURE_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, "interval" ORDER BY ts) AS rank_asc
    FROM features)
WHERE rank_asc <= 3
"""

PRICE_VS_SMA_LONG_SQL = f"""
WITH {GOLD_CTE}{newest_slice_cte(5000)}
SELECT ticker, "interval", ts, 'close' AS variable, close AS value FROM slice
UNION ALL
SELECT ticker, "interval", ts, 'sma_20' AS variable, sma_20 AS value FROM slice
"""

RETURN_HISTOGRAM_SQL = f"""
WITH {FEATURES_CTE},
vals AS (
    SELECT ticker, "interval", price_change AS x,
        min(price_change) OVER (PARTITION BY ticker, "interval") AS m,
        max(price_change) OVER (PARTITION BY ticker, "interval") AS mx
    FROM features WHERE price_change IS NOT NULL
),
binned AS (
    SELECT ticker, "interval", m, (mx - m) / 50.0 AS w,
        CASE WHEN mx = m THEN 1
             ELSE least(CAST(floor((x - m) / ((mx - m) / 50.0)) AS INTEGER) + 1, 50) END AS bin
    FROM vals
)
SELECT ticker, "interval", bin, m + (bin - 1) * w AS lower, m + bin * w AS upper,
    count(*)::BIGINT AS count
FROM binned GROUP BY ticker, "interval", bin, m, w
"""

ANALYSIS_RESULT_SUMMARY_SQL = f"""
WITH {FEATURES_CTE}
SELECT ticker, "interval", count(*)::BIGINT AS "rows", 12 AS columns, min(ts) AS first_ts,
    max(CASE WHEN rank_asc <= 3 THEN ts END) AS preview_last_ts
FROM (SELECT *, row_number() OVER (PARTITION BY ticker, "interval" ORDER BY ts) AS rank_asc
      FROM features)
GROUP BY ticker, "interval"
"""

DATASET_SUMMARY_SQL = f"""
WITH {FEATURES_CTE}
SELECT 'bronze' AS stage, count(*)::BIGINT AS "rows", 8 AS columns
    FROM raw_candles WHERE file_path LIKE '%.json'
UNION ALL SELECT 'silver', count(*)::BIGINT, 8 FROM silver
UNION ALL SELECT 'gold', count(*)::BIGINT, 11 FROM gold
UNION ALL SELECT 'analysis', count(*)::BIGINT, 12 FROM features
"""

# Tickers typed into requests: trimmed of Unicode white space, upper-cased, empties dropped.
NORMALIZED_CTE = r"""
typed_tickers AS (
    SELECT request_id, years_back, requested_at, unnest(tickers) AS raw_ticker FROM fetch_requests
),
normalized AS (
    SELECT DISTINCT request_id, years_back, requested_at,
        nullif(upper(regexp_replace(raw_ticker, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), '') AS ticker
    FROM typed_tickers
),
requested AS (
    SELECT *, ticker = 'IXCMP' AS is_index FROM normalized WHERE ticker IS NOT NULL
)"""

NORMALIZE_TICKERS_SQL = f"""
WITH {NORMALIZED_CTE}
SELECT request_id, ticker, is_index,
    CASE WHEN is_index THEN 'index' ELSE 'shares' END AS market,
    CASE WHEN is_index THEN 'SNDX' ELSE 'TQBR' END AS board
FROM requested
"""

PLAN_CTE = (
    NORMALIZED_CTE
    + """,
years AS (
    SELECT request_id, ticker, is_index, CAST(requested_at AS DATE) AS as_of,
        unnest(generate_series(year(CAST(requested_at AS DATE)) - coalesce(years_back, 3),
                               year(CAST(requested_at AS DATE)))) AS year
    FROM requested
),
daily AS (
    SELECT request_id, ticker, is_index, '1d' AS "interval", 24 AS interval_code,
        CAST(year AS INTEGER) AS year, CAST(NULL AS INTEGER) AS month
    FROM years
),
minute AS (
    SELECT request_id, ticker, is_index, '1m' AS "interval", 1 AS interval_code,
        CAST(year AS INTEGER) AS year, CAST(m AS INTEGER) AS month
    FROM (SELECT *, unnest(generate_series(1, CASE WHEN year = year(as_of) THEN month(as_of) ELSE 12 END)) AS m
          FROM years)
),
planned AS (SELECT * FROM daily UNION ALL SELECT * FROM minute),
bounds AS (
    SELECT DISTINCT ticker, "interval", year, month, is_index,
        make_date(year, coalesce(month, 1), 1) AS start_date,
        CASE WHEN "interval" = '1d' THEN make_date(year, 12, 31)
             ELSE last_day(make_date(year, month, 1)) END AS end_date,
        CASE WHEN "interval" = '1d' THEN ticker || '/1d/' || lpad(year::VARCHAR, 4, '0') || '.json'
             ELSE ticker || '/1m/' || lpad(year::VARCHAR, 4, '0') || '/' || lpad(month::VARCHAR, 2, '0') || '.json'
        END AS path
    FROM planned
),
landed AS (
    SELECT object_key AS key FROM lake_objects
    UNION
    SELECT regexp_extract(object_key, '^(raw/ticker=[^/]+/interval=[^/]+/year=[^/]+/month=[^/]+/)', 1)
    FROM lake_objects
),
pending AS (
    SELECT * FROM bounds b
    WHERE 'raw/' || b.path NOT IN (SELECT key FROM landed)
      AND ('raw/ticker=' || b.ticker || '/interval=' || b."interval" || '/year=' || b.year
           || '/month=' || coalesce(b.month, 0) || '/') NOT IN (SELECT key FROM landed)
)"""
)

PLAN_CHUNKS_SQL = f"WITH {PLAN_CTE} SELECT * FROM planned"

CHUNK_BOUNDS_SQL = f"""
WITH {PLAN_CTE} SELECT ticker, "interval", year, month, start_date, end_date, path FROM bounds
"""

PENDING_CHUNKS_SQL = f'WITH {PLAN_CTE} SELECT ticker, "interval", year, month, path FROM pending'

PLAN_PENDING_CHUNKS_SQL = f"""
WITH {PLAN_CTE}
SELECT ticker, "interval", year, month, is_index, start_date, end_date, path FROM pending
"""

INTERVAL_AVAILABILITY_SQL = f"""
WITH {GOLD_CTE}, {NORMALIZED_CTE},
wanted AS (SELECT DISTINCT upper(ticker) AS ticker FROM requested),
present AS (
    SELECT ticker, bool_or("interval" = '1d') AS has_1d, bool_or("interval" = '1m') AS has_1m
    FROM gold GROUP BY ticker
)
SELECT w.ticker, coalesce(has_1d, false) AS has_1d, coalesce(has_1m, false) AS has_1m,
    CASE WHEN coalesce(has_1d, false) THEN '1d' WHEN coalesce(has_1m, false) THEN '1m' END
        AS use_interval
FROM wanted w LEFT JOIN present p USING (ticker)
"""

LAKE_NAMES_CTE = """
names AS (
    SELECT DISTINCT regexp_extract(object_key, '^raw/([^/]+)', 1) AS name FROM lake_objects
),
listed AS (
    SELECT name AS ticker FROM names
    WHERE name <> '' AND length(name) >= 3 AND lower(name) <> name AND upper(name) = name
)"""

LIST_LAKE_TICKERS_SQL = f"WITH {LAKE_NAMES_CTE} SELECT ticker FROM listed ORDER BY ticker"

LINEAGE_LISTING_MISMATCH_SQL = f"""
WITH {LAKE_NAMES_CTE},
parsed AS (
    SELECT DISTINCT nullif(regexp_extract(file_path, {_NAMED}, 1), '') AS name
    FROM raw_candles WHERE file_path LIKE '%.json'
),
parsed_names AS (SELECT name FROM parsed WHERE name IS NOT NULL)
SELECT coalesce(l.ticker, p.name) AS name, l.ticker IS NOT NULL AS listed, p.name IS NOT NULL AS parsed
FROM listed l FULL OUTER JOIN parsed_names p ON l.ticker = p.name
WHERE l.ticker IS NULL OR p.name IS NULL
"""

REFRESH_OPEN_CHUNKS_SQL = r"""
WITH files AS (
    SELECT modified_at,
        CASE WHEN regexp_matches(object_key, '^raw/([A-Z0-9]{3,6})/1d/(\d{4})\.json$')
                 THEN regexp_extract(object_key, '^raw/([A-Z0-9]{3,6})/1d/(\d{4})\.json$', 1)
             WHEN regexp_matches(object_key, '^raw/([A-Z0-9]{3,6})/1m/(\d{4})/(\d{2})\.json$')
                 THEN regexp_extract(object_key, '^raw/([A-Z0-9]{3,6})/1m/(\d{4})/(\d{2})\.json$', 1)
             WHEN regexp_matches(object_key, '^raw/ticker=([A-Z0-9]{3,6})/interval=(1[dm])/year=(\d+)/month=(\d+)/[^/]+\.json$')
                 THEN regexp_extract(object_key, '^raw/ticker=([A-Z0-9]{3,6})/interval=(1[dm])/year=(\d+)/month=(\d+)/[^/]+\.json$', 1)
        END AS ticker,
        CASE WHEN regexp_matches(object_key, '^raw/([A-Z0-9]{3,6})/1d/(\d{4})\.json$') THEN '1d'
             WHEN regexp_matches(object_key, '^raw/([A-Z0-9]{3,6})/1m/(\d{4})/(\d{2})\.json$') THEN '1m'
             ELSE regexp_extract(object_key, '^raw/ticker=([A-Z0-9]{3,6})/interval=(1[dm])/year=(\d+)/month=(\d+)/[^/]+\.json$', 2)
        END AS "interval",
        CAST(CASE WHEN regexp_matches(object_key, '^raw/([A-Z0-9]{3,6})/1d/(\d{4})\.json$')
                 THEN regexp_extract(object_key, '^raw/([A-Z0-9]{3,6})/1d/(\d{4})\.json$', 2)
             WHEN regexp_matches(object_key, '^raw/([A-Z0-9]{3,6})/1m/(\d{4})/(\d{2})\.json$')
                 THEN regexp_extract(object_key, '^raw/([A-Z0-9]{3,6})/1m/(\d{4})/(\d{2})\.json$', 2)
             ELSE regexp_extract(object_key, '^raw/ticker=([A-Z0-9]{3,6})/interval=(1[dm])/year=(\d+)/month=(\d+)/[^/]+\.json$', 3)
        END AS INTEGER) AS year,
        CASE WHEN regexp_matches(object_key, '^raw/([A-Z0-9]{3,6})/1m/(\d{4})/(\d{2})\.json$')
                 THEN CAST(regexp_extract(object_key, '^raw/([A-Z0-9]{3,6})/1m/(\d{4})/(\d{2})\.json$', 3) AS INTEGER)
             WHEN regexp_matches(object_key, '^raw/ticker=([A-Z0-9]{3,6})/interval=(1[dm])/year=(\d+)/month=(\d+)/[^/]+\.json$')
                 THEN nullif(CAST(regexp_extract(object_key, '^raw/ticker=([A-Z0-9]{3,6})/interval=(1[dm])/year=(\d+)/month=(\d+)/[^/]+\.json$', 4) AS INTEGER), 0)
        END AS month
    FROM lake_objects
),
chunks AS (
    SELECT ticker, "interval", year, month, max(modified_at) AS last_modified
    FROM files WHERE ticker IS NOT NULL GROUP BY ALL
)
SELECT * FROM chunks
WHERE last_modified < CASE
    WHEN month IS NULL THEN CAST(make_date(year + 1, 1, 1) AS TIMESTAMP)
    WHEN month BETWEEN 1 AND 12 THEN CAST(make_date(year, month, 1) + INTERVAL 1 MONTH AS TIMESTAMP)
END
"""

RUN_LATEST_STATE_SQL = """
WITH adds AS (SELECT run_id, max(seq) AS add_seq FROM run_events WHERE kind = 'add' GROUP BY run_id),
since AS (
    SELECT e.*, a.add_seq FROM run_events e JOIN adds a USING (run_id) WHERE e.seq >= a.add_seq
)
SELECT run_id,
    arg_max(ticker, seq) FILTER (WHERE seq = add_seq) AS ticker,
    arg_max(progress, seq) FILTER (WHERE seq = add_seq OR (kind = 'update' AND progress IS NOT NULL))
        AS progress,
    arg_max(status, seq) FILTER (WHERE seq = add_seq OR (kind = 'update' AND coalesce(status, '') <> ''))
        AS status,
    arg_max(state, seq) FILTER (WHERE seq = add_seq OR (kind = 'update' AND coalesce(state, '') <> ''))
        AS state,
    max(seq) AS last_seq
FROM since GROUP BY run_id
"""

RUN_QUEUE_VIEW_SQL = f"""
WITH latest AS ({RUN_LATEST_STATE_SQL})
SELECT run_id, ticker, progress, status, state FROM latest
ORDER BY CASE WHEN state = 'PENDING' THEN 0 ELSE 1 END, run_id
LIMIT 5
"""

UPSERT_BY_KEY_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, name ORDER BY saved_at DESC, save_id DESC) AS rn,
        min(saved_at) OVER (PARTITION BY user_id, name) AS first_saved
    FROM analysis_saves
),
winners AS (SELECT user_id, name, code, first_saved FROM ranked WHERE rn = 1),
existing AS (
    SELECT t.id, t.user_id, t.name, coalesce(w.code, t.code) AS code, t.created_at
    FROM saved_analyses t LEFT JOIN winners w ON t.user_id = w.user_id AND t.name = w.name
),
fresh AS (
    SELECT w.* FROM winners w
    WHERE NOT EXISTS (SELECT 1 FROM saved_analyses t WHERE t.user_id = w.user_id AND t.name = w.name)
)
SELECT * FROM existing
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM saved_analyses) + row_number() OVER (ORDER BY user_id, name) AS id,
    user_id, name, code, first_saved AS created_at
FROM fresh
"""

LIST_BY_OWNER_SQL = """
SELECT o.username, a.id, a.name, a.code, a.created_at
FROM saved_analyses a JOIN owners o ON a.user_id = o.id
ORDER BY o.username, a.created_at DESC
"""

INTERVAL_CONSISTENCY_SQL = f"""
WITH {SILVER_CTE},
minute_ranked AS (
    SELECT *, CAST(ts AS DATE) AS day,
        row_number() OVER (PARTITION BY ticker, CAST(ts AS DATE) ORDER BY ts) AS first_rank,
        row_number() OVER (PARTITION BY ticker, CAST(ts AS DATE) ORDER BY ts DESC) AS last_rank
    FROM silver WHERE "interval" = '1m'
),
minute_days AS (
    SELECT ticker, day,
        max(CASE WHEN first_rank = 1 THEN open END) AS minute_open,
        max(high) AS minute_high, min(low) AS minute_low,
        max(CASE WHEN last_rank = 1 THEN close END) AS minute_close,
        sum(volume) AS minute_volume, count(*)::BIGINT AS minute_bars
    FROM minute_ranked GROUP BY ticker, day
),
daily AS (
    SELECT ticker, CAST(ts AS DATE) AS day, open, high, low, close, volume
    FROM silver WHERE "interval" = '1d'
)
SELECT d.ticker, d.day, d.open, d.high, d.low, d.close, d.volume,
    m.minute_open, m.minute_high, m.minute_low, m.minute_close, m.minute_volume, m.minute_bars,
    d.close - m.minute_close AS close_diff, d.high - m.minute_high AS high_diff,
    d.low - m.minute_low AS low_diff, d.volume - m.minute_volume AS volume_diff
FROM daily d JOIN minute_days m ON d.ticker = m.ticker AND d.day = m.day
"""

# Recorded exchange pages: body facts, the consumed chain per chunk, decoded records.
PAGES_CTE = """
facts AS (
    SELECT *,
        json_valid(body) AS valid_json,
        json_valid(body) AND json_type(body, '$.candles') = 'OBJECT' AS has_candles,
        CASE WHEN json_valid(body) AND json_type(body, '$.candles') = 'OBJECT'
                  AND json_type(body, '$.candles.data') = 'ARRAY'
             THEN CAST(json_array_length(body, '$.candles.data') AS INTEGER) END AS data_rows
    FROM candle_pages
),
steps AS (
    SELECT *, coalesce(http_status = 200 AND has_candles AND data_rows >= 500, false) AS continues
    FROM facts
),
chain AS (
    SELECT * FROM steps WHERE start_row = 0
    UNION ALL
    SELECT s.* FROM chain c JOIN steps s
      ON s.run_id = c.run_id AND s.ticker = c.ticker AND s.interval_code = c.interval_code
     AND s.from_date = c.from_date AND s.till_date = c.till_date
     AND s.start_row = c.start_row + c.data_rows
    WHERE c.continues
),
decoded_pages AS (
    SELECT page_id, json_extract_string(body, '$.candles.columns[*]') AS cols,
        json_extract(body, '$.candles.data') AS data
    FROM candle_pages
    WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.candles') = 'OBJECT'
      AND json_type(body, '$.candles.data') = 'ARRAY'
),
page_rows AS (
    SELECT page_id, cols, data, unnest(range(CAST(json_array_length(data) AS BIGINT))) AS row_no
    FROM decoded_pages
),
records AS (
    SELECT page_id, CAST(row_no AS INTEGER) AS row_no,
        json_extract_string(data, '$[' || row_no || '][' || (list_position(cols, 'begin') - 1) || ']') AS begin,
        TRY_CAST(json_extract_string(data, '$[' || row_no || '][' || (list_position(cols, 'open') - 1) || ']') AS DOUBLE) AS open,
        TRY_CAST(json_extract_string(data, '$[' || row_no || '][' || (list_position(cols, 'close') - 1) || ']') AS DOUBLE) AS close,
        TRY_CAST(json_extract_string(data, '$[' || row_no || '][' || (list_position(cols, 'high') - 1) || ']') AS DOUBLE) AS high,
        TRY_CAST(json_extract_string(data, '$[' || row_no || '][' || (list_position(cols, 'low') - 1) || ']') AS DOUBLE) AS low,
        TRY_CAST(json_extract_string(data, '$[' || row_no || '][' || (list_position(cols, 'volume') - 1) || ']') AS DOUBLE) AS volume,
        TRY_CAST(json_extract_string(data, '$[' || row_no || '][' || (list_position(cols, 'value') - 1) || ']') AS DOUBLE) AS value,
        json_extract_string(data, '$[' || row_no || '][' || (list_position(cols, 'end') - 1) || ']') AS "end"
    FROM page_rows
),
chunk_results AS (
    SELECT run_id, ticker, interval_code, from_date, till_date,
        bool_or(NOT continues AND (http_status <> 200 OR NOT valid_json)) AS failed,
        (SELECT count(*) FROM records r WHERE r.page_id IN (SELECT page_id FROM chain c2
            WHERE c2.run_id = c.run_id AND c2.ticker = c.ticker AND c2.interval_code = c.interval_code
              AND c2.from_date = c.from_date AND c2.till_date = c.till_date)) AS records
    FROM chain c
    GROUP BY run_id, ticker, interval_code, from_date, till_date
),
chunks AS (
    SELECT DISTINCT k.run_id, k.ticker, k.interval_code, k.from_date, k.till_date,
        CASE WHEN coalesce(r.failed, false) THEN 'FAILED'
             WHEN coalesce(r.records, 0) > 0 THEN 'SUCCESS' ELSE 'EMPTY' END AS outcome,
        CASE WHEN NOT coalesce(r.failed, false) THEN coalesce(r.records, 0) ELSE 0 END AS records
    FROM candle_pages k LEFT JOIN chunk_results r
      ON k.run_id = r.run_id AND k.ticker = r.ticker AND k.interval_code = r.interval_code
     AND k.from_date = r.from_date AND k.till_date = r.till_date
),
landed_records AS (
    SELECT c.ticker, CASE WHEN c.interval_code = 1 THEN '1m' ELSE '1d' END AS "interval",
        CAST(year(CAST(c.from_date AS DATE)) AS INTEGER) AS year,
        CASE WHEN c.interval_code = 1 THEN CAST(month(CAST(c.from_date AS DATE)) AS INTEGER) END AS month,
        r.begin, r.open, r.close, r.high, r.low, r.volume, r.value, r."end"
    FROM chain c
    JOIN chunks k ON c.run_id = k.run_id AND c.ticker = k.ticker AND c.interval_code = k.interval_code
     AND c.from_date = k.from_date AND c.till_date = k.till_date AND k.outcome = 'SUCCESS'
    JOIN records r ON r.page_id = c.page_id
)"""

FETCH_PAGED_CANDLES_SQL = f"""
WITH RECURSIVE {PAGES_CTE}
SELECT page_id, run_id, ticker, interval_code, start_row, http_status, data_rows, NOT continues AS last
FROM chain
"""

DECODE_CANDLE_PAGES_SQL = f"WITH RECURSIVE {PAGES_CTE} SELECT * FROM records"

INGEST_OUTCOMES_SQL = f"""
WITH RECURSIVE {PAGES_CTE}
SELECT run_id, count(*)::BIGINT AS chunks,
    count(*) FILTER (WHERE outcome = 'SUCCESS')::BIGINT AS succeeded,
    count(*) FILTER (WHERE outcome = 'EMPTY')::BIGINT AS empty,
    count(*) FILTER (WHERE outcome = 'FAILED')::BIGINT AS failed,
    sum(CASE WHEN outcome = 'SUCCESS' THEN records ELSE 0 END)::BIGINT AS rows_saved
FROM chunks GROUP BY run_id
"""

LAND_FETCHED_PAGES_SQL = f"WITH RECURSIVE {PAGES_CTE} SELECT * FROM landed_records"

WRITE_BRONZE_JSON_SQL = f"""
WITH RECURSIVE {PAGES_CTE}
SELECT ticker, "interval", year, coalesce(month, 0) AS month,
    begin, open, close, high, low, volume, value, "end"
FROM landed_records
"""

def _download_report(plan_cte: str) -> str:
    """Outcome of every planned chunk: SKIP when landed, else the replay of its chosen run."""
    return f"""
WITH RECURSIVE {plan_cte}, {PAGES_CTE},
runs AS (
    SELECT ticker, interval_code, from_date, till_date, run_id,
        max(CASE WHEN start_row = 0 THEN fetched_at END) AS first_fetched,
        max(CASE WHEN start_row = 0 THEN page_id END) AS first_page
    FROM candle_pages GROUP BY ticker, interval_code, from_date, till_date, run_id
),
ranked_runs AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, interval_code, from_date, till_date
        ORDER BY first_fetched DESC NULLS LAST, first_page DESC NULLS LAST, run_id DESC) AS rn
    FROM runs
),
chosen AS (
    SELECT k.* FROM chunks k JOIN ranked_runs r
      ON k.run_id = r.run_id AND k.ticker = r.ticker AND k.interval_code = r.interval_code
     AND k.from_date = r.from_date AND k.till_date = r.till_date AND r.rn = 1
)
SELECT b.ticker, b."interval", b.year, b.month, b.start_date, b.end_date, b.path,
    CASE WHEN p.path IS NULL THEN 'SKIP' ELSE coalesce(c.outcome, 'EMPTY') END AS outcome,
    CAST(CASE WHEN p.path IS NOT NULL AND c.outcome = 'SUCCESS' THEN c.records ELSE 0 END AS BIGINT) AS "rows"
FROM bounds b
LEFT JOIN pending p ON p.path = b.path
LEFT JOIN chosen c ON c.ticker = b.ticker
    AND c.interval_code = CASE WHEN b."interval" = '1m' THEN 1 ELSE 24 END
    AND c.from_date = strftime(b.start_date, '%Y-%m-%d') AND c.till_date = strftime(b.end_date, '%Y-%m-%d')
"""


RUN_ETL_SQL = _download_report(PLAN_CTE)

# The resync plans every listed store name, three years back from 2025-01-06.
RESYNC_LAKE_SQL = _download_report(
    LAKE_NAMES_CTE
    + ","
    + PLAN_CTE[PLAN_CTE.index("years AS (") :].replace(
        "FROM requested\n),\ndaily",
        "FROM (SELECT 0 AS request_id, ticker, ticker = 'IXCMP' AS is_index, 3 AS years_back,\n"
        "            TIMESTAMP '2025-01-06 00:00:00' AS requested_at FROM listed) requested\n),\ndaily",
    )
)

TRADES_ABOVE_SMA_SQL = f"""
WITH {GOLD_CTE},
held AS (
    SELECT *, close - sma_20 > 0.000001 AS held,
        row_number() OVER (PARTITION BY ticker, "interval" ORDER BY ts) AS n
    FROM gold
),
runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY ticker, "interval" ORDER BY ts) AS run FROM held WHERE held
),
trades AS (
    SELECT ticker, "interval", min(ts) AS entry_ts, arg_min(close, ts) AS entry_price, max(n) AS last_n, count(*) AS bars
    FROM runs GROUP BY ticker, "interval", run
)
SELECT t.ticker, t."interval", entry_ts, entry_price, h.ts AS exit_ts, h.close AS exit_price, bars,
    CASE WHEN entry_price <> 0 THEN (h.close / entry_price - 1) * 100 END AS return_pct
FROM trades t LEFT JOIN held h ON h.ticker = t.ticker AND h."interval" = t."interval" AND h.n = t.last_n + 1
"""

# The bar start of a fetched record: a date or a date and time, white space around it ignored.
_BEGIN = r"regexp_replace(r.begin, '^\s+|\s+$', '', 'g')"
BAR_TIME_OF_BEGIN = f"CASE WHEN regexp_matches({_BEGIN}, {_BAR_TIME}) THEN TRY_CAST({_BEGIN} AS TIMESTAMP) END"

PORTFOLIO_ABOVE_SMA_SQL = f"""
WITH {GOLD_CTE},
bars AS (
    SELECT ts, close, lag(close) OVER series AS before, lag(close - sma_20 > 0.000001) OVER series AS was_held
    FROM gold WHERE "interval" = '1d' WINDOW series AS (PARTITION BY ticker ORDER BY ts)
),
days AS (
    SELECT ts, count(*) FILTER (WHERE was_held AND before <> 0) AS positions,
        coalesce(avg(close / before - 1) FILTER (WHERE was_held AND before <> 0), 0) * 100 AS return_pct
    FROM bars GROUP BY ts
),
grown AS (SELECT *, product(1 + return_pct / 100) OVER (ORDER BY ts) AS equity FROM days)
SELECT *, round((equity / greatest(1, max(equity) OVER (ORDER BY ts)) - 1) * 100, 6) AS drawdown_pct FROM grown
"""

TUNED_SMA_PERIODS_SQL = f"""
WITH {SILVER_CTE},
averaged AS (
    SELECT ticker, ts, close, unnest(range(5, 201)) AS period FROM silver WHERE "interval" = '1d'
),
held AS (
    SELECT *, close - avg(close) OVER (
        PARTITION BY ticker, period ORDER BY ts ROWS BETWEEN period - 1 PRECEDING AND CURRENT ROW) > 0.000001 AS held
    FROM averaged
),
changes AS (
    SELECT ticker, period, year(ts) AS year, lag(held) OVER series AS was_held,
        close / nullif(lag(close) OVER series, 0) AS growth
    FROM held WINDOW series AS (PARTITION BY ticker, period ORDER BY ts)
),
years AS (
    SELECT ticker, period, year, coalesce(product(growth) FILTER (WHERE was_held), 1) AS rule,
        coalesce(product(growth), 1) AS hold
    FROM changes GROUP BY ticker, period, year
),
pasts AS (
    SELECT *, round((product(rule) OVER (PARTITION BY ticker, period ORDER BY year
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1) * 100, 6) AS past_pct
    FROM years
)
SELECT ticker, year::INTEGER AS year, period::INTEGER AS period, past_pct, (rule - 1) * 100 AS year_pct, (hold - 1) * 100 AS hold_pct
FROM pasts WHERE past_pct IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, year ORDER BY past_pct DESC, period) = 1
"""

VERIFY_AGAINST_EXCHANGE_SQL = f"""
WITH RECURSIVE {PAGES_CTE}, {SILVER_CTE},
downloads AS (
    SELECT c.*, CASE WHEN c.interval_code = 1 THEN '1m' ELSE '1d' END AS "interval"
    FROM chain c JOIN chunks k ON c.run_id = k.run_id AND c.ticker = k.ticker AND c.interval_code = k.interval_code
     AND c.from_date = k.from_date AND c.till_date = k.till_date AND k.outcome <> 'FAILED'
),
periods AS (
    SELECT ticker, "interval", from_date, till_date, interval_code, run_id,
        try_strptime(from_date, '%Y-%m-%d')::DATE AS first_day, try_strptime(till_date, '%Y-%m-%d')::DATE AS last_day
    FROM downloads WHERE first_day <= last_day
    QUALIFY row_number() OVER (
        PARTITION BY ticker, "interval", from_date, till_date ORDER BY fetched_at DESC, page_id DESC) = 1
),
fetched AS (
    SELECT p.ticker, p."interval", p.from_date, p.till_date, {BAR_TIME_OF_BEGIN} AS ts, r.open, r.high, r.low, r.close, r.volume
    FROM periods p JOIN downloads d USING (run_id, ticker, interval_code, from_date, till_date)
    JOIN records r ON r.page_id = d.page_id
    WHERE r.close IS NOT NULL AND NOT isnan(r.close) AND {BAR_TIME_OF_BEGIN}::DATE BETWEEN first_day AND last_day
    QUALIFY row_number() OVER (PARTITION BY p.ticker, p."interval", p.from_date, p.till_date, {BAR_TIME_OF_BEGIN}
        ORDER BY r.volume DESC NULLS LAST, r.close DESC NULLS LAST, r.high DESC NULLS LAST, r.low DESC NULLS LAST,
                 r.open DESC NULLS LAST) = 1
),
stored AS (
    SELECT p.from_date, p.till_date, s.* FROM periods p
    JOIN silver s ON s.ticker = p.ticker AND s."interval" = p."interval" AND s.ts::DATE BETWEEN first_day AND last_day
),
bars AS (
    SELECT ticker, "interval", from_date, till_date, f.close AS fetched_close, s.close AS stored_close,
        (f.open, f.high, f.low, f.close, f.volume) IS DISTINCT FROM (s.open, s.high, s.low, s.close, s.volume) AS differs
    FROM fetched f FULL JOIN stored s USING (ticker, "interval", from_date, till_date, ts)
)
SELECT ticker, "interval", from_date, till_date, count(fetched_close) AS exchange_bars, count(stored_close) AS lake_bars,
    count(*) FILTER (WHERE fetched_close IS NOT NULL AND stored_close IS NULL) AS missing,
    count(*) FILTER (WHERE fetched_close IS NULL AND stored_close IS NOT NULL) AS extra,
    count(*) FILTER (WHERE fetched_close IS NOT NULL AND stored_close IS NOT NULL AND differs) AS different
FROM periods LEFT JOIN bars USING (ticker, "interval", from_date, till_date)
GROUP BY ticker, "interval", from_date, till_date
"""

BAR_REVISIONS_SQL = f"""
WITH {SILVER_CTE.replace("        file_path,", "        file_path, landed_at, line,").replace(
    "SELECT ticker, \"interval\", ts, open, high, low, close, volume FROM typed_all", "SELECT * FROM typed_all")},
landings AS (
    SELECT *, concat_ws('|', coalesce(open::VARCHAR, '-'), coalesce(high::VARCHAR, '-'), coalesce(low::VARCHAR, '-'),
                        coalesce(close::VARCHAR, '-'), coalesce(volume::VARCHAR, '-')) AS bar,
        row_number() OVER (PARTITION BY ticker, "interval", ts ORDER BY landed_at, file_path, line) AS up,
        row_number() OVER (PARTITION BY ticker, "interval", ts ORDER BY landed_at DESC, file_path DESC, line DESC) AS down
    FROM usable
),
bars AS (
    SELECT ticker, "interval", ts, count(DISTINCT bar) AS versions, min(landed_at) AS first_landed_at,
        max(landed_at) AS last_landed_at,
        max(close) FILTER (WHERE up = 1) AS first_close, max(close) FILTER (WHERE down = 1) AS last_close,
        max(volume) FILTER (WHERE up = 1) AS first_volume, max(volume) FILTER (WHERE down = 1) AS last_volume,
        max(bar) FILTER (WHERE down = 1) AS last_bar
    FROM landings GROUP BY ticker, "interval", ts
)
SELECT b.ticker, b."interval", b.ts, versions, first_landed_at, last_landed_at, first_close, last_close,
    first_volume, last_volume,
    last_bar = concat_ws('|', coalesce(open::VARCHAR, '-'), coalesce(high::VARCHAR, '-'), coalesce(low::VARCHAR, '-'),
                         coalesce(close::VARCHAR, '-'), coalesce(volume::VARCHAR, '-')) AS silver_is_latest
FROM bars b JOIN silver s ON s.ticker = b.ticker AND s."interval" = b."interval" AND s.ts = b.ts
WHERE versions > 1
"""

# Indicators over hourly and weekly candles: the indicator steps applied to derived bars.
CHART_INTERVALS_SQL = f"""
WITH {SILVER_CTE.replace("silver AS (", "bars AS (")},
numbers AS (
    SELECT ticker, ts, CASE WHEN "interval" = '1m' THEN '1h' ELSE '1w' END AS "interval",
        CASE WHEN "interval" = '1m' THEN date_trunc('hour', ts) ELSE date_trunc('week', ts)::TIMESTAMP END AS start,
        CASE WHEN NOT isnan(open) THEN open END AS open, CASE WHEN NOT isnan(high) THEN high END AS high,
        CASE WHEN NOT isnan(low) THEN low END AS low, close, CASE WHEN NOT isnan(volume) THEN volume END AS volume
    FROM bars
),
silver AS (
    SELECT ticker, "interval", start AS ts, arg_min(open, ts) FILTER (WHERE open IS NOT NULL) AS open,
        max(high) AS high, min(low) AS low, arg_max(close, ts) AS close, sum(volume) AS volume, count(*) AS bars
    FROM numbers GROUP BY ticker, "interval", start
){GOLD_CTE[len(SILVER_CTE):]}
SELECT g.* EXCLUDE (created_at), s.bars FROM gold g JOIN silver s USING (ticker, "interval", ts)
"""

# Every expected minute as a row of its own.
SERIES_GAPS_SQL = f"""
WITH {SILVER_CTE},
bars AS (SELECT DISTINCT ticker, date_trunc('minute', ts) AS m FROM silver WHERE "interval" = '1m'),
spans AS (SELECT ticker, min(m)::DATE AS first_day, max(m)::DATE AS last_day FROM bars GROUP BY ticker),
minutes AS (
    SELECT ticker, opens_at, closes_at,
        unnest(generate_series(date_trunc('minute', opens_at), closes_at, INTERVAL 1 MINUTE)) AS m
    FROM trading_sessions WHERE closes_at IS NOT NULL
),
missing AS (
    SELECT DISTINCT e.ticker, e.m FROM minutes e JOIN spans s ON s.ticker = e.ticker
        AND e.m::DATE BETWEEN s.first_day AND s.last_day
    WHERE e.m >= opens_at AND e.m < closes_at
      AND NOT EXISTS (SELECT 1 FROM bars b WHERE b.ticker = e.ticker AND b.m = e.m)
),
runs AS (
    SELECT *, m - row_number() OVER (PARTITION BY ticker ORDER BY m) * INTERVAL 1 MINUTE AS run FROM missing
)
SELECT ticker, min(m) AS gap_start, max(m) AS gap_end, count(*) AS minutes FROM runs GROUP BY ticker, run
"""

NEAREST_SHARES_SQL = f"""
WITH changes AS ({PCT_CHANGE_SQL}),
daily AS (SELECT ticker, ts, price_change FROM changes WHERE "interval" = '1d' AND price_change IS NOT NULL),
pairs AS (
    SELECT a.ticker, b.ticker AS peer, round(corr(a.price_change, b.price_change), 9) AS correlation, count(*) AS days
    FROM daily a JOIN daily b ON a.ts = b.ts AND a.ticker <> b.ticker
    GROUP BY a.ticker, b.ticker
    HAVING count(*) >= 20 AND min(a.price_change) < max(a.price_change) AND min(b.price_change) < max(b.price_change)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer) AS rank FROM pairs
)
SELECT ticker, peer, rank, correlation, days FROM ranked WHERE rank <= 10
"""

MACD_SQL = f"""
WITH RECURSIVE {SILVER_CTE},
numbered AS (SELECT *, row_number() OVER (PARTITION BY ticker, "interval" ORDER BY ts) AS n FROM silver),
averages AS (
    SELECT ticker, "interval", n, close AS ema_12, close AS ema_26, 0.0::DOUBLE AS signal FROM numbered WHERE n = 1
    UNION ALL
    SELECT ticker, "interval", n, ema_12, ema_26, signal + (ema_12 - ema_26 - signal) / 5
    FROM (
        SELECT b.ticker, b."interval", b.n, ema_12 + (close - ema_12) * 2 / 13 AS ema_12,
               ema_26 + (close - ema_26) * 2 / 27 AS ema_26, signal
        FROM averages a JOIN numbered b ON b.ticker = a.ticker AND b."interval" = a."interval" AND b.n = a.n + 1
    )
)
SELECT ticker, "interval", ts, close, ema_12, ema_26, round(ema_12 - ema_26, 6) AS macd, round(signal, 6) AS signal,
       round(ema_12 - ema_26 - signal, 6) AS histogram
FROM numbered JOIN averages USING (ticker, "interval", n)
"""

QUERIES = {
    "macd": MACD_SQL,
    "backtest_portfolio": PORTFOLIO_ABOVE_SMA_SQL,
    "tune_sma_rule": TUNED_SMA_PERIODS_SQL,
    "verify_against_exchange": VERIFY_AGAINST_EXCHANGE_SQL,
    "backtest_price_vs_sma": TRADES_ABOVE_SMA_SQL,
    "bar_revisions": BAR_REVISIONS_SQL,
    "build_chart_intervals": CHART_INTERVALS_SQL,
    "series_gaps": SERIES_GAPS_SQL,
    "nearest_shares": NEAREST_SHARES_SQL,
    "run_etl": RUN_ETL_SQL,
    "resync_lake": RESYNC_LAKE_SQL,
    "fetch_paged_candles": FETCH_PAGED_CANDLES_SQL,
    "decode_candle_pages": DECODE_CANDLE_PAGES_SQL,
    "ingest_outcomes": INGEST_OUTCOMES_SQL,
    "land_fetched_pages": LAND_FETCHED_PAGES_SQL,
    "write_bronze_json": WRITE_BRONZE_JSON_SQL,
    "interval_consistency": INTERVAL_CONSISTENCY_SQL,
    "cast_candles": CAST_CANDLES_SQL,
    "drop_incomplete": DROP_INCOMPLETE_SQL,
    "dedup_candles": SILVER_SQL,
    "bronze_to_silver": SILVER_SQL,
    "filter_tickers": FILTER_TICKERS_SQL,
    "scan_silver": SCAN_SILVER_SQL,
    "path_lineage": PATH_LINEAGE_SQL,
    "bronze_reject_report": BRONZE_REJECT_REPORT_SQL,
    "check_gold_keys": CHECK_GOLD_KEYS_SQL,
    "series_coverage": SERIES_COVERAGE_SQL,
    "sma_20": SMA_20_SQL,
    "price_gain_loss": PRICE_GAIN_LOSS_SQL,
    "avg_gain_loss_14": AVG_GAIN_LOSS_14_SQL,
    "rsi_14": RSI_14_SQL,
    "pct_change": PCT_CHANGE_SQL,
    "bar_range": BAR_RANGE_SQL,
    "gold_rows": GOLD_SQL,
    "silver_to_gold": GOLD_SQL,
    "select_series": SELECT_SERIES_SQL,
    "latest_n_bars": LATEST_N_BARS_SQL,
    "latest_n_bars_all_series": LATEST_N_BARS_ALL_SERIES_SQL,
    "export_series_csv": NEWEST_5000_PER_SERIES_SQL,
    "list_tickers": LIST_TICKERS_SQL,
    "feature_preset": FEATURE_PRESET_SQL,
    "apply_per_series": FEATURE_PRESET_SQL,
    "export_analysis": FEATURE_PRESET_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "price_vs_sma_long": PRICE_VS_SMA_LONG_SQL,
    "return_histogram": RETURN_HISTOGRAM_SQL,
    "analysis_result_summary": ANALYSIS_RESULT_SUMMARY_SQL,
    "dataset_summary": DATASET_SUMMARY_SQL,
    "normalize_tickers": NORMALIZE_TICKERS_SQL,
    "plan_chunks": PLAN_CHUNKS_SQL,
    "chunk_bounds": CHUNK_BOUNDS_SQL,
    "pending_chunks": PENDING_CHUNKS_SQL,
    "plan_pending_chunks": PLAN_PENDING_CHUNKS_SQL,
    "interval_availability": INTERVAL_AVAILABILITY_SQL,
    "list_lake_tickers": LIST_LAKE_TICKERS_SQL,
    "lineage_listing_mismatch": LINEAGE_LISTING_MISMATCH_SQL,
    "refresh_open_chunks": REFRESH_OPEN_CHUNKS_SQL,
    "run_latest_state": RUN_LATEST_STATE_SQL,
    "run_queue_view": RUN_QUEUE_VIEW_SQL,
    "upsert_by_key": UPSERT_BY_KEY_SQL,
    "list_by_owner": LIST_BY_OWNER_SQL,
}
