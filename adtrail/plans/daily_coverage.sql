-- Per UTC day: distinct messaging psids (both directions), those with a last touch, and the share.
WITH lt AS (
  SELECT DISTINCT ON (psid) psid, ad_id FROM ad_referrals WHERE source = 'ADS'
  ORDER BY psid, referred_at DESC NULLS LAST, id DESC
), d AS (
  SELECT CAST(timezone('UTC', m.sent_at) AS DATE) AS day,
         COUNT(DISTINCT m.psid) AS conversations,
         COUNT(DISTINCT lt.psid) AS attributed
  FROM chat_messages m LEFT JOIN lt ON lt.psid = m.psid
  WHERE m.sent_at IS NOT NULL AND m.psid IS NOT NULL
  GROUP BY 1
)
SELECT day, CAST(conversations AS BIGINT) AS conversations, CAST(attributed AS BIGINT) AS attributed,
       CASE WHEN conversations > 0 THEN CAST(CAST((2000 * attributed + conversations) // (2 * conversations)
                                                  AS DECIMAL(20,0)) * 0.1 AS DECIMAL(5,1)) END AS coverage_pct
FROM d ORDER BY day DESC
