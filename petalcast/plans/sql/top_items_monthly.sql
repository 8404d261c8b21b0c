WITH per_item AS (
    SELECT strftime(saleDate, '%Y-%m') AS month, pumName AS pum_name, CAST(sum(totAmt) AS BIGINT) AS revenue
    FROM auction_lots WHERE saleDate IS NOT NULL GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC NULLS LAST, pum_name ASC) AS rank,
           sum(revenue) OVER (PARTITION BY month) AS total
    FROM per_item
)
SELECT month, rank::INTEGER AS rank, pum_name, revenue,
       CASE WHEN total = 0 THEN NULL ELSE revenue::DOUBLE / total END AS share
FROM ranked WHERE rank <= 5
