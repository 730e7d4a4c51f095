-- Order count, revenue and first and last order per non-empty buyer phone.
SELECT phone, CAST(COUNT(*) AS BIGINT) AS orders, CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(24,0)) AS clv,
       MIN(ordered_at) AS first_order, MAX(ordered_at) AS last_order
FROM shop_orders WHERE phone IS NOT NULL AND phone <> ''
GROUP BY phone
