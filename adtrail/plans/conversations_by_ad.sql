-- Contacts writing in 2026-06-01..2026-06-30 (Asia/Ho_Chi_Minh dates) per last-touch ad.
WITH lt AS (
  SELECT DISTINCT ON (psid) psid, ad_id FROM ad_referrals WHERE source = 'ADS'
  ORDER BY psid, referred_at DESC NULLS LAST, id DESC
)
SELECT lt.ad_id, CAST(COUNT(DISTINCT m.psid) AS BIGINT) AS conversations
FROM chat_messages m JOIN lt ON lt.psid = m.psid
WHERE m.direction = 'in'
  AND CAST(timezone('Asia/Ho_Chi_Minh', m.sent_at) AS DATE) BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
GROUP BY lt.ad_id
ORDER BY conversations DESC
