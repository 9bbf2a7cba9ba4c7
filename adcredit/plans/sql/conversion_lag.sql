-- Days from click to lead for the two ad platforms' attributed visitors.
WITH paid AS (
    SELECT * FROM sessions WHERE medium IS NOT NULL AND medium <> 'organic'
),
{attribution},
lags AS (
    SELECT * EXCLUDE (utm_content), CAST(CAST(created_at AS DATE) - CAST(visit_date AS DATE) AS INTEGER) AS diff_lids_day
    FROM attributed WHERE utm_source IN ('yandex', 'vk')
)
SELECT * FROM lags
