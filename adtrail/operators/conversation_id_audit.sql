-- Pending psids, those with any lookup row, and messages still unfilled after the repair.
WITH pending AS (
  SELECT DISTINCT psid FROM chat_messages
  WHERE conversation_id IS NULL
    AND sent_at >= now() - INTERVAL 7 DAY
), hit AS (
  SELECT DISTINCT ON (psid) psid, conversation_id AS hit FROM conv_lookup
  ORDER BY psid, page_rank, pos
), repaired AS (
  SELECT COALESCE(m.conversation_id, h.hit) AS conversation_id
  FROM chat_messages m
  LEFT JOIN (SELECT hit.* FROM hit JOIN pending USING (psid)) h ON h.psid = m.psid
)
SELECT CAST((SELECT COUNT(*) FROM pending) AS BIGINT) AS pending,
       CAST((SELECT COUNT(*) FROM pending WHERE psid IN (SELECT psid FROM conv_lookup)) AS BIGINT) AS resolved,
       CAST((SELECT COUNT(*) FROM repaired WHERE conversation_id IS NULL) AS BIGINT) AS still_missing
