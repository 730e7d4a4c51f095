-- Earliest inbound message time per psid over all history.
SELECT psid, MIN(sent_at) AS first_in
FROM chat_messages WHERE direction = 'in'
GROUP BY psid
