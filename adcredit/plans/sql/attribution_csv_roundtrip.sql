-- The whole attribution table, which the CSV round trip must reproduce exactly.
WITH paid AS (
    SELECT * FROM sessions WHERE medium IS NOT NULL AND medium <> 'organic'
),
{attribution}
SELECT * EXCLUDE (utm_content) FROM attributed
