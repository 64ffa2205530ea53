SELECT seq, timezone('UTC', market_timestamp) AS local_time FROM quotes
