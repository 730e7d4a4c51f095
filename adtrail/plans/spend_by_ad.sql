-- Spend, impressions and messaging results per ad over all dates.
SELECT ad_id,
       CAST(COALESCE(SUM(spend), 0) AS DECIMAL(24,0)) AS spend,
       CAST(COALESCE(SUM(impressions), 0) AS BIGINT) AS impressions,
       CAST(SUM(COALESCE(results_msg, 0)) AS BIGINT) AS results_msg
FROM ad_spend
GROUP BY ad_id
