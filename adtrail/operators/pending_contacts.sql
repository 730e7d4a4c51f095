-- Psids with an unfilled message sent in the last 7 days.
SELECT DISTINCT psid FROM chat_messages
WHERE conversation_id IS NULL
  AND sent_at >= now() - INTERVAL 7 DAY
