SELECT seq,
    CAST(floor(minute(timezone('UTC', market_timestamp)) / 10) AS INTEGER) AS minute_bucket,
    to_timestamp(epoch_us(market_timestamp) // 600000000 * 600) AS bucket_start
FROM quotes
