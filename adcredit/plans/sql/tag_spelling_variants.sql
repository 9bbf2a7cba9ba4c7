-- Tag values equal after trimming and lower-casing but spelled differently.
WITH tags AS (
    SELECT 'source' AS tag_name, source AS raw_value FROM sessions
    UNION ALL SELECT 'medium', medium FROM sessions
    UNION ALL SELECT 'campaign', campaign FROM sessions
    UNION ALL SELECT 'source', utm_source FROM ya_ads
    UNION ALL SELECT 'medium', utm_medium FROM ya_ads
    UNION ALL SELECT 'campaign', utm_campaign FROM ya_ads
    UNION ALL SELECT 'source', utm_source FROM vk_ads
    UNION ALL SELECT 'medium', utm_medium FROM vk_ads
    UNION ALL SELECT 'campaign', utm_campaign FROM vk_ads
),
per_value AS (
    SELECT tag_name, lower(regexp_replace(raw_value, '^\s+|\s+$', '', 'g')) AS normalized, raw_value, count(*) AS rows
    FROM tags WHERE raw_value IS NOT NULL GROUP BY tag_name, raw_value
)
SELECT tag_name, normalized, raw_value, rows FROM per_value
WHERE (tag_name, normalized) IN (SELECT tag_name, normalized FROM per_value GROUP BY 1, 2 HAVING count(*) >= 2)
