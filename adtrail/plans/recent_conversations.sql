-- The 20 contacts with the latest inbound message, masked, with ad label and first inbound text.
WITH lt AS (
  SELECT DISTINCT ON (psid) psid, ad_id FROM ad_referrals WHERE source = 'ADS'
  ORDER BY psid, referred_at DESC NULLS LAST, id DESC
), latest AS (
  SELECT psid, MAX(sent_at) AS last_inbound_at FROM chat_messages
  WHERE direction = 'in' AND psid IS NOT NULL AND sent_at IS NOT NULL
  GROUP BY psid ORDER BY last_inbound_at DESC, psid ASC LIMIT 20
), first AS (
  SELECT DISTINCT ON (psid) psid, body FROM chat_messages
  WHERE direction = 'in' AND psid IN (SELECT psid FROM latest)
  ORDER BY psid, sent_at ASC NULLS LAST, message_id ASC
)
SELECT right(l.psid, 6) AS masked_id, lt.ad_id,
       CASE WHEN lt.psid IS NOT NULL THEN 'ad' ELSE 'organic' END AS label,
       substring(f.body, 1, 50) AS first_message, l.last_inbound_at
FROM latest l LEFT JOIN first f ON f.psid = l.psid LEFT JOIN lt ON lt.psid = l.psid
ORDER BY l.last_inbound_at DESC
