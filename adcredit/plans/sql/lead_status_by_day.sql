-- For each day, the last record of every lead up to its end.
WITH days AS (SELECT unnest(generate_series(min(updated_at)::DATE, max(updated_at)::DATE, INTERVAL 1 DAY))::DATE AS status_day FROM lead_history),
last_of_day AS (
    SELECT DISTINCT ON (lead_id, updated_at::DATE) lead_id, updated_at::DATE AS day, status_id, amount
    FROM lead_history ORDER BY lead_id, updated_at::DATE, updated_at DESC, change_id DESC
),
states AS (
    SELECT DISTINCT ON (status_day, lead_id) status_day, status_id, amount
    FROM days JOIN last_of_day ON day <= status_day ORDER BY status_day, lead_id, day DESC
)
SELECT status_day, count(*) FILTER (status_id IS NULL OR status_id NOT IN (142, 143)) AS open_leads, count(*) FILTER (status_id = 142) AS won_leads,
    count(*) FILTER (status_id = 143) AS lost_leads, coalesce(sum(amount) FILTER (status_id = 142), 0)::BIGINT AS won_amount
FROM states GROUP BY status_day
