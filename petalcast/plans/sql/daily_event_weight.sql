-- uses: typed_event_list
WITH ev AS (
    SELECT event_date AS date, sum(CASE WHEN event_name = '졸업식' THEN event_count * 5 ELSE event_count * 5000 END) AS w, count(*) AS n
    FROM typed_event_list
    WHERE (event_name <> '졸업식' OR event_count >= 100) AND event_date < DATE '2024-01-14'
    GROUP BY 1
), s AS (SELECT saleDate AS date, sum(totAmt) AS a FROM auction_lots WHERE saleDate IS NOT NULL GROUP BY 1)
SELECT coalesce(s.date, ev.date) AS date, CAST(s.a AS BIGINT) AS tot_amt, CAST(ev.w AS BIGINT) AS event_weight,
       coalesce(ev.n, 0) AS events
FROM s FULL JOIN ev ON s.date = ev.date
