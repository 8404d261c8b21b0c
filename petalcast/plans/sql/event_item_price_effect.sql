-- uses: typed_event_list
WITH ev AS (SELECT DISTINCT event_date, event_name FROM typed_event_list WHERE event_date IS NOT NULL AND event_name IS NOT NULL),
w AS (
    SELECT e.event_date, e.event_name, l.pumName AS pum_name,
           sum(l.totAmt) FILTER (WHERE l.saleDate < e.event_date) AS ba,
           sum(l.totQty) FILTER (WHERE l.saleDate < e.event_date) AS before_qty,
           sum(l.totAmt) FILTER (WHERE l.saleDate >= e.event_date) AS aa,
           sum(l.totQty) FILTER (WHERE l.saleDate >= e.event_date) AS after_qty
    FROM ev e JOIN auction_lots l ON l.saleDate BETWEEN e.event_date - 7 AND e.event_date + 6
    GROUP BY 1, 2, 3
), p AS (
    SELECT event_date, event_name, pum_name,
           CASE WHEN before_qty = 0 THEN NULL ELSE ba::DOUBLE / before_qty END AS before_price,
           CASE WHEN after_qty = 0 THEN NULL ELSE aa::DOUBLE / after_qty END AS after_price,
           CAST(before_qty AS BIGINT) AS before_qty, CAST(after_qty AS BIGINT) AS after_qty
    FROM w
)
SELECT *, CASE WHEN before_price IS NULL OR after_price IS NULL OR before_price = 0 THEN NULL ELSE after_price / before_price - 1 END AS lift
FROM p
