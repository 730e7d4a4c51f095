-- Order-contact pairs (by phone, or the order alone) whose credited psid has a last touch.
WITH lt AS (
  SELECT DISTINCT ON (psid) psid, ad_id FROM ad_referrals WHERE source = 'ADS'
  ORDER BY psid, referred_at DESC NULLS LAST, id DESC
), pairs AS (
  SELECT o.order_id, c.psid AS contact_psid, COALESCE(o.psid, c.psid) AS credited_psid,
         o.revenue, o.ordered_at
  FROM shop_orders o LEFT JOIN contacts c ON c.phone = o.phone
)
SELECT p.order_id, p.contact_psid, p.credited_psid, lt.ad_id, p.revenue, p.ordered_at
FROM pairs p JOIN lt ON lt.psid = p.credited_psid
