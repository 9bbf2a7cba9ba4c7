-- Each source's share of all spend.
WITH s AS (SELECT utm_source, CAST(sum(daily_spent) AS BIGINT) AS total_cost
           FROM (SELECT utm_source, daily_spent FROM ya_ads UNION ALL SELECT utm_source, daily_spent FROM vk_ads) AS a
           GROUP BY utm_source)
SELECT utm_source, total_cost, CAST(total_cost AS DOUBLE) / nullif(sum(total_cost) OVER (), 0) AS share FROM s
