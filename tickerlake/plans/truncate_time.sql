SELECT seq,
    to_timestamp(epoch_us(market_timestamp) // 60000000 * 60) AS minute_mark,
    to_timestamp(epoch_us(market_timestamp) // 3600000000 * 3600) AS hour_mark
FROM quotes
