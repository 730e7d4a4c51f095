-- Messages after filling unfilled conversation ids of recently active psids from their best lookup hit.
WITH pending AS (
  SELECT DISTINCT psid FROM chat_messages
  WHERE conversation_id IS NULL
    AND sent_at >= now() - INTERVAL 7 DAY
), hit AS (
  SELECT DISTINCT ON (psid) psid, conversation_id AS hit FROM conv_lookup
  ORDER BY psid, page_rank, pos
)
SELECT m.message_id, COALESCE(m.conversation_id, h.hit) AS conversation_id, m.psid, m.direction, m.body,
       m.sent_at, m.created_at
FROM chat_messages m
LEFT JOIN (SELECT hit.* FROM hit JOIN pending USING (psid)) h ON h.psid = m.psid
