-- Visitor ids spelled in more than one letter case.
WITH ids AS (
    SELECT visitor_id, 1 AS s, 0 AS l FROM sessions WHERE visitor_id IS NOT NULL
    UNION ALL SELECT visitor_id, 0, 1 FROM leads WHERE visitor_id IS NOT NULL
)
SELECT lower(visitor_id) AS normalized, count(DISTINCT visitor_id) AS spellings,
       CAST(sum(s) AS BIGINT) AS session_rows, CAST(sum(l) AS BIGINT) AS lead_rows
FROM ids GROUP BY 1 HAVING count(DISTINCT visitor_id) >= 2
