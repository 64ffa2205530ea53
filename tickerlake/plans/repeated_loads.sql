SELECT
    symbol,
    CAST(sum(n) AS BIGINT) AS quotes,
    CAST(count(*) AS BIGINT) AS distinct_quotes,
    CAST(sum(n) - count(*) AS BIGINT) AS repeated
FROM (SELECT symbol, seq, count(*) AS n FROM quotes GROUP BY symbol, seq) AS per_quote
GROUP BY symbol
