-- uses: graduation_detail
WITH c AS (SELECT event_date, count(*) AS entries FROM graduation_detail WHERE strftime(event_date, '%Y-%m') = landed_month GROUP BY 1)
SELECT * FROM (SELECT row_number() OVER (ORDER BY entries DESC, event_date ASC)::INTEGER AS rank, event_date, entries FROM c)
WHERE rank <= 10
