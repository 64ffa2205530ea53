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
)
SELECT symbol, market_timestamp, seq, rsi FROM rsi
