-- Per-column completeness and cardinality of sessions.
SELECT 'sessions' AS table_name, 'visitor_id' AS column_name, count(*) FILTER (WHERE visitor_id IS NULL) AS null_rows,
       CAST(count(*) FILTER (WHERE regexp_matches(visitor_id, '^\s*$')) AS BIGINT) AS empty_rows, count(DISTINCT visitor_id) AS distinct_values FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'visit_date' AS column_name, count(*) FILTER (WHERE visit_date IS NULL) AS null_rows,
       CAST(0 AS BIGINT) AS empty_rows, count(DISTINCT visit_date) AS distinct_values FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'source' AS column_name, count(*) FILTER (WHERE source IS NULL) AS null_rows,
       CAST(count(*) FILTER (WHERE regexp_matches(source, '^\s*$')) AS BIGINT) AS empty_rows, count(DISTINCT source) AS distinct_values FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'medium' AS column_name, count(*) FILTER (WHERE medium IS NULL) AS null_rows,
       CAST(count(*) FILTER (WHERE regexp_matches(medium, '^\s*$')) AS BIGINT) AS empty_rows, count(DISTINCT medium) AS distinct_values FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'campaign' AS column_name, count(*) FILTER (WHERE campaign IS NULL) AS null_rows,
       CAST(count(*) FILTER (WHERE regexp_matches(campaign, '^\s*$')) AS BIGINT) AS empty_rows, count(DISTINCT campaign) AS distinct_values FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'content' AS column_name, count(*) FILTER (WHERE content IS NULL) AS null_rows,
       CAST(count(*) FILTER (WHERE regexp_matches(content, '^\s*$')) AS BIGINT) AS empty_rows, count(DISTINCT content) AS distinct_values FROM sessions
