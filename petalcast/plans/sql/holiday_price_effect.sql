WITH h AS (SELECT DISTINCT date AS holiday_date, name AS holiday_name FROM public_holidays),
s AS (
  SELECT h.holiday_date, h.holiday_name, l.pumName AS pum_name,
    sum(totAmt) FILTER (WHERE l.saleDate < h.holiday_date) AS ba, sum(totQty) FILTER (WHERE l.saleDate < h.holiday_date) AS bq,
    sum(totAmt) FILTER (WHERE l.saleDate > h.holiday_date) AS aa, sum(totQty) FILTER (WHERE l.saleDate > h.holiday_date) AS aq
  FROM h JOIN auction_lots l ON l.saleDate BETWEEN h.holiday_date - 7 AND h.holiday_date + 7 AND l.saleDate <> h.holiday_date
  GROUP BY ALL),
p AS (SELECT *, ba / nullif(bq, 0) AS before_price, aa / nullif(aq, 0) AS after_price FROM s)
SELECT holiday_date, holiday_name, pum_name, before_price, after_price, after_price / nullif(before_price, 0) - 1 AS lift FROM p
