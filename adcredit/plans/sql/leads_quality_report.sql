-- Per-column completeness and cardinality of leads.
SELECT 'leads' AS table_name, 'lead_id' AS column_name, count(*) FILTER (WHERE lead_id IS NULL) AS null_rows,
       CAST(count(*) FILTER (WHERE regexp_matches(lead_id, '^\s*$')) AS BIGINT) AS empty_rows, count(DISTINCT lead_id) AS distinct_values FROM leads
UNION ALL
SELECT 'leads' AS table_name, 'visitor_id' AS column_name, count(*) FILTER (WHERE visitor_id IS NULL) AS null_rows,
       CAST(count(*) FILTER (WHERE regexp_matches(visitor_id, '^\s*$')) AS BIGINT) AS empty_rows, count(DISTINCT visitor_id) AS distinct_values FROM leads
UNION ALL
SELECT 'leads' AS table_name, 'created_at' AS column_name, count(*) FILTER (WHERE created_at IS NULL) AS null_rows,
       CAST(0 AS BIGINT) AS empty_rows, count(DISTINCT created_at) AS distinct_values FROM leads
UNION ALL
SELECT 'leads' AS table_name, 'amount' AS column_name, count(*) FILTER (WHERE amount IS NULL) AS null_rows,
       CAST(0 AS BIGINT) AS empty_rows, count(DISTINCT amount) AS distinct_values FROM leads
UNION ALL
SELECT 'leads' AS table_name, 'closing_reason' AS column_name, count(*) FILTER (WHERE closing_reason IS NULL) AS null_rows,
       CAST(count(*) FILTER (WHERE regexp_matches(closing_reason, '^\s*$')) AS BIGINT) AS empty_rows, count(DISTINCT closing_reason) AS distinct_values FROM leads
UNION ALL
SELECT 'leads' AS table_name, 'status_id' AS column_name, count(*) FILTER (WHERE status_id IS NULL) AS null_rows,
       CAST(0 AS BIGINT) AS empty_rows, count(DISTINCT status_id) AS distinct_values FROM leads
