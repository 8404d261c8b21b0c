-- uses: typed_event_list
WITH ev AS (
    SELECT event_date, event_name,
           CASE WHEN event_name = '졸업식' THEN event_count * 5 ELSE event_count * 5000 END AS modified_event_count
    FROM typed_event_list
    WHERE (event_name <> '졸업식' OR event_count >= 100) AND event_date < DATE '2024-01-14'
), s AS (
    SELECT saleDate, totQty, CAST(sum(totAmt) AS BIGINT) AS totAmt FROM auction_lots GROUP BY saleDate, totQty
)
SELECT coalesce(s.saleDate, ev.event_date) AS date, s.totAmt, s.totQty, ev.event_name, ev.modified_event_count
FROM s FULL JOIN ev ON s.saleDate = ev.event_date
