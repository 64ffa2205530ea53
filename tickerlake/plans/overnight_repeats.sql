WITH polls AS (
    -- Stored copies of a poll share seq and count once.
    SELECT DISTINCT seq, symbol, market_timestamp, fetched_at, current_price
    FROM quotes
    WHERE symbol IS NOT NULL AND fetched_at IS NOT NULL
),
sessions AS (
    SELECT opens_at, closes_at
    FROM trading_calendar
    QUALIFY row_number() OVER (PARTITION BY session_date ORDER BY published_at DESC NULLS LAST, entry_id DESC) = 1
),
compared AS (
    SELECT
        symbol,
        NOT EXISTS (SELECT 1 FROM sessions AS s WHERE s.opens_at <= p.fetched_at AND p.fetched_at < s.closes_at) AS closed,
        row_number() OVER fetch_order > 1
        AND market_timestamp IS NOT DISTINCT FROM lag(market_timestamp) OVER fetch_order
        AND current_price IS NOT DISTINCT FROM lag(current_price) OVER fetch_order AS same
    FROM polls AS p
    WINDOW fetch_order AS (PARTITION BY symbol ORDER BY fetched_at, market_timestamp NULLS FIRST, seq)
)
SELECT
    symbol,
    CAST(count(*) AS BIGINT) AS polls,
    CAST(count(*) FILTER (WHERE closed) AS BIGINT) AS closed_polls,
    CAST(count(*) FILTER (WHERE closed AND same) AS BIGINT) AS repeats
FROM compared
GROUP BY symbol
