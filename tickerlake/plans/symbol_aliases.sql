WITH spellings AS (
    SELECT upper(trim(symbol)) AS ticker, symbol, CAST(count(*) AS BIGINT) AS quotes
    FROM quotes
    WHERE symbol IS NOT NULL
    GROUP BY 1, 2
)
SELECT ticker, symbol, quotes
FROM spellings
WHERE ticker IN (SELECT ticker FROM spellings GROUP BY ticker HAVING count(*) > 1)
