WITH polls AS (
    -- Stored copies of a poll share seq and count once.
    SELECT DISTINCT seq, symbol, market_timestamp, fetched_at, current_price
    FROM quotes
)
SELECT
    symbol,
    CAST(count(*) AS BIGINT) AS quotes,
    avg(lag) AS avg_lag_seconds,
    max(lag) AS max_lag_seconds,
    CAST(count(*) FILTER (WHERE lag > 600) AS BIGINT) AS late_quotes
FROM (
    SELECT symbol, (epoch_us(fetched_at) - epoch_us(market_timestamp)) / 1000000.0 AS lag
    FROM polls
    WHERE market_timestamp IS NOT NULL AND fetched_at IS NOT NULL
) AS compared
GROUP BY symbol
