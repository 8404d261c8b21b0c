WITH flagged AS (
    SELECT *, list_filter([
        CASE WHEN saleDate IS NULL THEN 'no_date' END,
        CASE WHEN totAmt IS NULL THEN 'no_amount' END,
        CASE WHEN totQty IS NULL THEN 'no_quantity' END,
        CASE WHEN totQty <= 0 THEN 'bad_quantity' END,
        CASE WHEN minAmt IS NOT NULL AND avgAmt IS NOT NULL AND maxAmt IS NOT NULL
              AND NOT (minAmt <= avgAmt AND avgAmt <= maxAmt) THEN 'price_order' END,
        CASE WHEN flowerGubn NOT BETWEEN 1 AND 4 THEN 'bad_category' END], lambda x: x IS NOT NULL) AS issues
    FROM auction_lots
)
SELECT * FROM flagged WHERE len(issues) > 0
