WITH polls AS (
    -- Stored copies of a poll share seq and count once.
    SELECT DISTINCT seq, symbol, market_timestamp, fetched_at, current_price
    FROM quotes
),
buckets AS (
    SELECT DISTINCT symbol, CAST(timezone('UTC', market_timestamp) AS DATE) AS trade_date, to_timestamp(epoch_us(market_timestamp) // 600000000 * 600) AS bucket_start
    FROM polls
    WHERE market_timestamp IS NOT NULL
),
grid AS (
    SELECT symbol, trade_date, unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 10 MINUTE)) AS bucket_start
    FROM buckets
    GROUP BY symbol, trade_date
)
SELECT g.symbol, g.trade_date, g.bucket_start
FROM grid AS g
WHERE NOT EXISTS (
    SELECT 1 FROM buckets AS b WHERE b.symbol IS NOT DISTINCT FROM g.symbol AND b.bucket_start = g.bucket_start
)
