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
)
SELECT symbol, candle_time, candle_low, candle_high, candle_open, candle_close, trend_line FROM candles
