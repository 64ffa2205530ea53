SELECT seq,
    CAST(floor(epoch_us(market_timestamp) / 1000000) AS BIGINT) AS market_epoch,
    CAST(floor(epoch_us(fetched_at) / 1000000) AS BIGINT) AS fetched_epoch
FROM quotes
