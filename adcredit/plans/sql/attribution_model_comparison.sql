-- Every sale with each of its touches, credited by three models.
WITH sold AS (
    SELECT row_number() OVER () AS sale, visitor_id, created_at, coalesce(amount, 0) AS amount
    FROM (SELECT DISTINCT * FROM leads WHERE status_id = 142)
),
touches AS (
    SELECT sale, amount, source, medium, campaign, count(*) OVER (PARTITION BY sale) AS n,
        row_number() OVER (PARTITION BY sale ORDER BY visit_date DESC, source NULLS LAST, medium NULLS LAST, campaign NULLS LAST) AS from_end,
        row_number() OVER (PARTITION BY sale ORDER BY visit_date, source NULLS LAST, medium NULLS LAST, campaign NULLS LAST) AS from_start
    FROM sold JOIN (SELECT DISTINCT * FROM sessions WHERE medium <> 'organic') AS s
        ON s.visitor_id = sold.visitor_id AND s.visit_date <= sold.created_at
)
SELECT source AS utm_source, medium AS utm_medium, campaign AS utm_campaign,
    count(*) FILTER (from_end = 1) AS last_sales, count(*) FILTER (from_start = 1) AS first_sales, sum(1 / n) AS linear_sales,
    coalesce(sum(amount) FILTER (from_end = 1), 0)::BIGINT AS last_revenue,
    coalesce(sum(amount) FILTER (from_start = 1), 0)::BIGINT AS first_revenue, sum(amount / n) AS linear_revenue
FROM touches GROUP BY source, medium, campaign
