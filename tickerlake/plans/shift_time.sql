SELECT seq, market_timestamp - INTERVAL 10 MINUTE AS shifted FROM quotes
