-- Lead ids with two or more distinct records.
WITH d AS (SELECT lead_id, visitor_id, created_at, amount, closing_reason, status_id, count(*) AS n FROM leads GROUP BY ALL)
SELECT lead_id, count(*) AS records, CAST(sum(n) AS BIGINT) AS rows,
       list_sort(list_distinct(list(status_id) FILTER (WHERE status_id IS NOT NULL))) AS statuses,
       max(amount) AS max_amount
FROM d GROUP BY lead_id HAVING count(*) >= 2
