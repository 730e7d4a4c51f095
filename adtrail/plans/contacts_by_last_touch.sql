-- Contacts per last-touch ad, NULL ad kept, whether or not they wrote.
WITH lt AS (
  SELECT DISTINCT ON (psid) psid, ad_id FROM ad_referrals WHERE source = 'ADS'
  ORDER BY psid, referred_at DESC NULLS LAST, id DESC
)
SELECT ad_id, CAST(COUNT(*) AS BIGINT) AS conversations FROM lt GROUP BY ad_id ORDER BY conversations DESC
