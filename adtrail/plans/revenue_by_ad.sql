-- Orders placed in local dates 2026-06-01..2026-06-30 (Asia/Ho_Chi_Minh) credited to last-touch ads:
-- each order pairs with every contact of its phone, credits its own psid when set, and its
-- revenue is summed once per pair that reaches a touch; orders are counted distinct.
WITH lt AS (
  SELECT DISTINCT ON (psid) psid, ad_id FROM ad_referrals WHERE source = 'ADS'
  ORDER BY psid, referred_at DESC NULLS LAST, id DESC
), pairs AS (
  SELECT o.order_id, o.revenue, COALESCE(o.psid, c.psid) AS credited
  FROM shop_orders o LEFT JOIN contacts c ON c.phone = o.phone
  WHERE CAST(timezone('Asia/Ho_Chi_Minh', o.ordered_at) AS DATE) BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
)
SELECT lt.ad_id, CAST(COUNT(DISTINCT p.order_id) AS BIGINT) AS orders,
       CAST(COALESCE(SUM(p.revenue), 0) AS DECIMAL(24,0)) AS revenue
FROM pairs p JOIN lt ON lt.psid = p.credited
GROUP BY lt.ad_id
