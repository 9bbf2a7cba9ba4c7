-- Attribution down to the creative tag.
WITH paid AS (
    SELECT * FROM sessions WHERE medium IS NOT NULL AND medium <> 'organic'
),
{attribution}
SELECT * FROM attributed
