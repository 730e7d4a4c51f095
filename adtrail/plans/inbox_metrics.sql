-- Inbox headline for local dates 2026-06-01..2026-06-30 (Asia/Ho_Chi_Minh).
WITH fi AS (
  SELECT psid, MIN(sent_at) AS first_in FROM chat_messages WHERE direction = 'in' GROUP BY psid
), new AS (
  SELECT psid FROM fi
  WHERE CAST(timezone('Asia/Ho_Chi_Minh', first_in) AS DATE) BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
), total AS (
  SELECT COUNT(DISTINCT psid) AS n FROM chat_messages
  WHERE direction = 'in'
    AND CAST(timezone('Asia/Ho_Chi_Minh', sent_at) AS DATE) BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
)
SELECT CAST(total.n AS BIGINT) AS total_conversations,
       CAST((SELECT COUNT(*) FROM new) AS BIGINT) AS new_contacts,
       CAST(GREATEST(total.n - (SELECT COUNT(*) FROM new), 0) AS BIGINT) AS returning_contacts,
       CAST((SELECT COUNT(DISTINCT psid) FROM new
             WHERE psid IN (SELECT psid FROM ad_referrals WHERE source = 'ADS')) AS BIGINT)
         AS new_contacts_from_ads
FROM total
