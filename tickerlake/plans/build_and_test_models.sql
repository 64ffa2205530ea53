WITH silver AS (
    -- Priced quotes; day fields rounded to cents and the percent change to four
    -- decimals, halves away from zero on the value's shortest decimal spelling.
    SELECT
        seq,
        symbol,
        current_price,
        CASE WHEN isnan(day_high) OR isinf(day_high) THEN day_high ELSE CAST(round(CAST(CAST(day_high AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS day_high,
        CASE WHEN isnan(day_low) OR isinf(day_low) THEN day_low ELSE CAST(round(CAST(CAST(day_low AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS day_low,
        CASE WHEN isnan(day_open) OR isinf(day_open) THEN day_open ELSE CAST(round(CAST(CAST(day_open AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS day_open,
        CASE WHEN isnan(prev_close) OR isinf(prev_close) THEN prev_close ELSE CAST(round(CAST(CAST(prev_close AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS prev_close,
        change_amount,
        CASE WHEN isnan(change_percent) OR isinf(change_percent) THEN change_percent ELSE CAST(round(CAST(CAST(change_percent AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DOUBLE) END AS change_percent,
        market_timestamp,
        fetched_at
    FROM quotes
    WHERE current_price IS NOT NULL
),
last_quotes AS (
    SELECT symbol, current_price, change_amount, change_percent
    FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC NULLS LAST, market_timestamp DESC NULLS LAST, seq DESC NULLS LAST) AS rn FROM silver
    ) AS ranked
    WHERE rn = 1
),
heatmap AS (
    SELECT
        symbol,
        CASE WHEN isnan((max(current_price) - min(current_price)) / NULLIF(min(current_price), 0) * 100) OR isinf((max(current_price) - min(current_price)) / NULLIF(min(current_price), 0) * 100) THEN (max(current_price) - min(current_price)) / NULLIF(min(current_price), 0) * 100 ELSE CAST(round(CAST(CAST((max(current_price) - min(current_price)) / NULLIF(min(current_price), 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS change_percent_10min
    FROM silver
    WHERE market_timestamp >= TIMESTAMPTZ '2026-03-06 20:55:00+00' - INTERVAL 10 MINUTE
    GROUP BY symbol
),
anchor AS (
    SELECT to_timestamp(epoch_us(max(market_timestamp)) // 60000000 * 60) AS max_time FROM silver
),
avg_volatility AS (
    SELECT
        s.symbol,
        avg(CASE WHEN s.market_timestamp BETWEEN a.max_time - INTERVAL 10 MINUTE AND a.max_time THEN s.current_price END)
            AS avg_price_10min,
        stddev_pop(s.current_price) AS volatility,
        stddev_pop(s.current_price) / NULLIF(avg(s.current_price), 0) AS relative_volatility
    FROM silver AS s
    CROSS JOIN anchor AS a
    WHERE s.symbol IS NOT NULL
    GROUP BY s.symbol
    HAVING count(CASE WHEN s.market_timestamp BETWEEN a.max_time - INTERVAL 10 MINUTE AND a.max_time THEN 1 END) > 0
),
changes AS (
    -- price change since the symbol's previous quote, split into rise and fall
    SELECT
        symbol, market_timestamp, fetched_at, seq,
        coalesce(CASE WHEN step > 0 THEN step END, 0) AS rise,
        coalesce(CASE WHEN step < 0 THEN -step END, 0) AS fall
    FROM (
        SELECT *, current_price - lag(current_price) OVER (PARTITION BY symbol ORDER BY market_timestamp ASC NULLS FIRST, fetched_at ASC NULLS FIRST, seq ASC NULLS FIRST) AS step
        FROM silver
    ) AS stepped
),
rsi AS (
    SELECT
        symbol, market_timestamp, fetched_at, seq,
        CASE
            WHEN mean_fall = 0 THEN 100.0
            ELSE 100.0 - 100.0 / (1.0 + mean_rise / mean_fall)
        END AS rsi
    FROM (
        SELECT
            *,
            avg(rise) OVER eleven AS mean_rise,
            avg(fall) OVER eleven AS mean_fall
        FROM changes
        WINDOW eleven AS (PARTITION BY symbol ORDER BY market_timestamp ASC NULLS FIRST, fetched_at ASC NULLS FIRST, seq ASC NULLS FIRST ROWS BETWEEN 10 PRECEDING AND CURRENT ROW)
    ) AS framed
),
candles AS (
    SELECT
        symbol,
        candle_time,
        min(day_low) AS candle_low,
        max(day_high) AS candle_high,
        max(CASE WHEN first_rank = 1 THEN current_price END) AS candle_open,
        max(CASE WHEN last_rank = 1 THEN current_price END) AS candle_close,
        avg(current_price) AS trend_line
    FROM (
        SELECT
            *,
            to_timestamp(epoch_us(market_timestamp) // 600000000 * 600) AS candle_time,
            row_number() OVER (PARTITION BY symbol, to_timestamp(epoch_us(market_timestamp) // 600000000 * 600) ORDER BY market_timestamp ASC NULLS FIRST, fetched_at ASC NULLS FIRST, seq ASC NULLS FIRST) AS first_rank,
            row_number() OVER (PARTITION BY symbol, to_timestamp(epoch_us(market_timestamp) // 600000000 * 600) ORDER BY market_timestamp DESC NULLS LAST, fetched_at DESC NULLS LAST, seq DESC NULLS LAST) AS last_rank
        FROM silver
        WHERE market_timestamp IS NOT NULL
    ) AS timed
    GROUP BY symbol, candle_time
),
top_candles AS (
    SELECT symbol, candle_time, candle_low, candle_high, candle_open, candle_close, trend_line
    FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY candle_time DESC) AS rn FROM candles
    ) AS ranked
    WHERE rn <= 12
)
SELECT model, check_name, column_name, failures, failures = 0 AS passed FROM (
SELECT 'silver' AS model, 'not_null' AS check_name, 'symbol' AS column_name, CAST(count(*) FILTER (WHERE symbol IS NULL) AS BIGINT) AS failures FROM silver
UNION ALL
SELECT 'silver' AS model, 'not_null' AS check_name, 'current_price' AS column_name, CAST(count(*) FILTER (WHERE current_price IS NULL) AS BIGINT) AS failures FROM silver
UNION ALL
SELECT 'silver' AS model, 'not_null' AS check_name, 'day_high' AS column_name, CAST(count(*) FILTER (WHERE day_high IS NULL) AS BIGINT) AS failures FROM silver
UNION ALL
SELECT 'silver' AS model, 'not_null' AS check_name, 'day_low' AS column_name, CAST(count(*) FILTER (WHERE day_low IS NULL) AS BIGINT) AS failures FROM silver
UNION ALL
SELECT 'silver' AS model, 'not_null' AS check_name, 'day_open' AS column_name, CAST(count(*) FILTER (WHERE day_open IS NULL) AS BIGINT) AS failures FROM silver
UNION ALL
SELECT 'silver' AS model, 'not_null' AS check_name, 'prev_close' AS column_name, CAST(count(*) FILTER (WHERE prev_close IS NULL) AS BIGINT) AS failures FROM silver
UNION ALL
SELECT 'silver' AS model, 'not_null' AS check_name, 'market_timestamp' AS column_name, CAST(count(*) FILTER (WHERE market_timestamp IS NULL) AS BIGINT) AS failures FROM silver
UNION ALL
SELECT 'silver' AS model, 'not_null' AS check_name, 'fetched_at' AS column_name, CAST(count(*) FILTER (WHERE fetched_at IS NULL) AS BIGINT) AS failures FROM silver
UNION ALL
SELECT 'silver' AS model, 'positive_values' AS check_name, 'current_price' AS column_name, CAST(count(*) FILTER (WHERE current_price <= 0) AS BIGINT) AS failures FROM silver
UNION ALL
SELECT 'silver' AS model, 'non_future_timestamps' AS check_name, 'market_timestamp' AS column_name, CAST(count(*) FILTER (WHERE market_timestamp > TIMESTAMPTZ '2026-03-06 20:55:00+00') AS BIGINT) AS failures FROM silver
UNION ALL
SELECT 'silver' AS model, 'non_future_timestamps' AS check_name, 'fetched_at' AS column_name, CAST(count(*) FILTER (WHERE fetched_at > TIMESTAMPTZ '2026-03-06 20:55:00+00') AS BIGINT) AS failures FROM silver
UNION ALL
SELECT 'silver' AS model, 'silver_price_order' AS check_name, CAST(NULL AS VARCHAR) AS column_name, CAST(count(*) FILTER (WHERE (day_low > day_high OR day_open > day_high OR prev_close > day_high OR day_low > day_open OR day_low > prev_close)) AS BIGINT) AS failures FROM silver
UNION ALL
SELECT 'last_quotes' AS model, 'not_null' AS check_name, 'symbol' AS column_name, CAST(count(*) FILTER (WHERE symbol IS NULL) AS BIGINT) AS failures FROM last_quotes
UNION ALL
SELECT 'last_quotes' AS model, 'not_null' AS check_name, 'current_price' AS column_name, CAST(count(*) FILTER (WHERE current_price IS NULL) AS BIGINT) AS failures FROM last_quotes
UNION ALL
SELECT 'last_quotes' AS model, 'not_null' AS check_name, 'change_percent' AS column_name, CAST(count(*) FILTER (WHERE change_percent IS NULL) AS BIGINT) AS failures FROM last_quotes
UNION ALL
SELECT 'last_quotes' AS model, 'positive_values' AS check_name, 'current_price' AS column_name, CAST(count(*) FILTER (WHERE current_price <= 0) AS BIGINT) AS failures FROM last_quotes
UNION ALL
SELECT 'candlestick_10min' AS model, 'not_null' AS check_name, 'symbol' AS column_name, CAST(count(*) FILTER (WHERE symbol IS NULL) AS BIGINT) AS failures FROM top_candles
UNION ALL
SELECT 'candlestick_10min' AS model, 'not_null' AS check_name, 'candle_open' AS column_name, CAST(count(*) FILTER (WHERE candle_open IS NULL) AS BIGINT) AS failures FROM top_candles
UNION ALL
SELECT 'candlestick_10min' AS model, 'not_null' AS check_name, 'candle_close' AS column_name, CAST(count(*) FILTER (WHERE candle_close IS NULL) AS BIGINT) AS failures FROM top_candles
UNION ALL
SELECT 'candlestick_10min' AS model, 'valid_price_order' AS check_name, CAST(NULL AS VARCHAR) AS column_name, CAST(count(*) FILTER (WHERE (coalesce(NOT (candle_low <= candle_open), false) OR coalesce(NOT (candle_open <= candle_high), false) OR coalesce(NOT (candle_low <= candle_close), false) OR coalesce(NOT (candle_close <= candle_high), false))) AS BIGINT) AS failures FROM top_candles
UNION ALL
SELECT 'heatmap_change_10min' AS model, 'not_null' AS check_name, 'symbol' AS column_name, CAST(count(*) FILTER (WHERE symbol IS NULL) AS BIGINT) AS failures FROM heatmap
UNION ALL
SELECT 'heatmap_change_10min' AS model, 'not_null' AS check_name, 'change_percent_10min' AS column_name, CAST(count(*) FILTER (WHERE change_percent_10min IS NULL) AS BIGINT) AS failures FROM heatmap
UNION ALL
SELECT 'avg_volatility_10min' AS model, 'not_null' AS check_name, 'symbol' AS column_name, CAST(count(*) FILTER (WHERE symbol IS NULL) AS BIGINT) AS failures FROM avg_volatility
UNION ALL
SELECT 'avg_volatility_10min' AS model, 'not_null' AS check_name, 'relative_volatility' AS column_name, CAST(count(*) FILTER (WHERE relative_volatility IS NULL) AS BIGINT) AS failures FROM avg_volatility
UNION ALL
SELECT 'avg_volatility_10min' AS model, 'positive_values' AS check_name, 'avg_price_10min' AS column_name, CAST(count(*) FILTER (WHERE avg_price_10min <= 0) AS BIGINT) AS failures FROM avg_volatility
UNION ALL
SELECT 'rsi_index' AS model, 'not_null' AS check_name, 'symbol' AS column_name, CAST(count(*) FILTER (WHERE symbol IS NULL) AS BIGINT) AS failures FROM rsi
UNION ALL
SELECT 'rsi_index' AS model, 'not_null' AS check_name, 'rsi' AS column_name, CAST(count(*) FILTER (WHERE rsi IS NULL) AS BIGINT) AS failures FROM rsi
) AS report
