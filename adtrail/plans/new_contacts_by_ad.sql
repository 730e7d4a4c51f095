-- Contacts whose first inbound message ever falls in local dates 2026-06-01..2026-06-30
-- (Asia/Ho_Chi_Minh), counted per last-touch ad; touches without an ad id form the NULL group.
WITH lt AS (
  SELECT DISTINCT ON (psid) psid, ad_id FROM ad_referrals WHERE source = 'ADS'
  ORDER BY psid, referred_at DESC NULLS LAST, id DESC
), fi AS (
  SELECT psid, MIN(sent_at) AS first_in FROM chat_messages WHERE direction = 'in' GROUP BY psid
)
SELECT lt.ad_id, COUNT(DISTINCT fi.psid) AS new_contacts
FROM fi JOIN lt ON lt.psid = fi.psid
WHERE CAST(timezone('Asia/Ho_Chi_Minh', fi.first_in) AS DATE) BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
GROUP BY lt.ad_id
