WITH polls AS (
    -- Stored copies of a poll share seq and count once.
    SELECT DISTINCT seq, symbol, market_timestamp, fetched_at, current_price
    FROM quotes
)
SELECT
    symbol,
    CAST(timezone('UTC', market_timestamp) AS DATE) AS trade_date,
    CAST(count(*) AS BIGINT) AS polls,
    CAST(count(*) FILTER (WHERE same) AS BIGINT) AS unchanged
FROM (
    SELECT
        *,
        row_number() OVER fetch_order > 1
        AND market_timestamp IS NOT DISTINCT FROM lag(market_timestamp) OVER fetch_order
        AND current_price IS NOT DISTINCT FROM lag(current_price) OVER fetch_order AS same
    FROM polls
    WINDOW fetch_order AS (PARTITION BY symbol ORDER BY fetched_at NULLS FIRST, market_timestamp NULLS FIRST, seq)
) AS compared
GROUP BY 1, 2
