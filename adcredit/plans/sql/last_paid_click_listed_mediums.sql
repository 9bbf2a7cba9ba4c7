-- Attribution where only the seven listed mediums are paid.
WITH paid AS (
    SELECT * FROM sessions WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
),
{attribution}
SELECT * EXCLUDE (utm_content) FROM attributed
