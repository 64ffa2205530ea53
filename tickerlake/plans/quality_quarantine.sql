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
)
SELECT seq, symbol, failed_checks
FROM (
    SELECT seq, symbol, list_sort(list_filter([
        CASE WHEN symbol IS NULL THEN 'not_null_symbol' END, CASE WHEN current_price IS NULL THEN 'not_null_current_price' END, CASE WHEN day_high IS NULL THEN 'not_null_day_high' END, CASE WHEN day_low IS NULL THEN 'not_null_day_low' END, CASE WHEN day_open IS NULL THEN 'not_null_day_open' END, CASE WHEN prev_close IS NULL THEN 'not_null_prev_close' END, CASE WHEN market_timestamp IS NULL THEN 'not_null_market_timestamp' END, CASE WHEN fetched_at IS NULL THEN 'not_null_fetched_at' END,
        CASE WHEN current_price <= 0 THEN 'positive_values' END,
        CASE WHEN market_timestamp > TIMESTAMPTZ '2026-03-06 20:55:00+00' THEN 'non_future_market_timestamp' END,
        CASE WHEN fetched_at > TIMESTAMPTZ '2026-03-06 20:55:00+00' THEN 'non_future_fetched_at' END,
        CASE WHEN (day_low > day_high OR day_open > day_high OR prev_close > day_high OR day_low > day_open OR day_low > prev_close) THEN 'silver_price_order' END
    ], lambda x: x IS NOT NULL)) AS failed_checks
    FROM silver
) AS flagged
WHERE len(failed_checks) > 0
