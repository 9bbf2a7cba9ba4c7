-- The ten attributed visitors with the largest deals, in report order.
WITH paid AS (
    SELECT * FROM sessions WHERE medium IS NOT NULL AND medium <> 'organic'
),
{attribution}
SELECT * EXCLUDE (utm_content) FROM attributed
ORDER BY amount DESC NULLS LAST, visit_date ASC NULLS LAST, utm_source ASC NULLS LAST,
         utm_medium ASC NULLS LAST, utm_campaign ASC NULLS LAST, visitor_id ASC NULLS LAST
LIMIT 10
