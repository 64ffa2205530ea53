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
anchor AS (
    SELECT to_timestamp(epoch_us(max(market_timestamp)) // 60000000 * 60) AS max_time FROM silver
)
SELECT s.seq, s.symbol, s.current_price, s.market_timestamp
FROM silver AS s
JOIN anchor AS a ON s.market_timestamp BETWEEN a.max_time - INTERVAL 10 MINUTE AND a.max_time
