-- Purchases with current customer attributes.
SELECT p.purchase_id, p.customer_id, p.purchased_at, p.amount, p.channel, c.city, c.state, c.country
FROM purchases p LEFT JOIN customer_current c ON p.customer_id = c.customer_id
