-- Per non-empty contact phone, the earliest first touch among contacts sharing it.
WITH ft AS (
  SELECT DISTINCT ON (psid) psid, id, ad_id, referred_at
  FROM ad_referrals WHERE source = 'ADS'
  ORDER BY psid, referred_at ASC NULLS LAST, id ASC
)
SELECT DISTINCT ON (c.phone) c.phone, ft.ad_id AS first_ad, ft.referred_at
FROM contacts c JOIN ft ON ft.psid = c.psid
WHERE c.phone IS NOT NULL AND c.phone <> ''
ORDER BY c.phone, ft.referred_at ASC NULLS LAST, ft.id ASC
