-- uses: typed_event_list
WITH ev AS (SELECT DISTINCT event_date, event_name FROM typed_event_list WHERE event_date IS NOT NULL AND event_name IS NOT NULL),
p AS (
    SELECT e.event_date, e.event_name,
           (SELECT CASE WHEN sum(totQty) = 0 OR sum(totAmt) = 0 THEN NULL ELSE sum(totAmt)::DOUBLE / sum(totQty) END FROM auction_lots
            WHERE saleDate BETWEEN e.event_date - 7 AND e.event_date - 1) AS before_price,
           (SELECT CASE WHEN sum(totQty) = 0 OR sum(totAmt) = 0 THEN NULL ELSE sum(totAmt)::DOUBLE / sum(totQty) END FROM auction_lots
            WHERE saleDate BETWEEN e.event_date AND e.event_date + 6) AS after_price
    FROM ev e
)
SELECT event_date, event_name, before_price, after_price,
       CASE WHEN before_price IS NULL OR after_price IS NULL OR before_price = 0 THEN NULL ELSE after_price / before_price - 1 END AS lift
FROM p
