-- Lowest-numbered tier whose unit band holds each non-discount charge's quantity.
SELECT c.id AS charge_id, c.quantity, min(t.tier) AS tier,
  arg_min(t.price, t.tier) AS price
FROM rate_plan_charge c
LEFT JOIN rate_plan_charge_tier t ON t.rate_plan_charge_id = c.id
  AND t.starting_unit <= c.quantity AND (t.ending_unit IS NULL OR c.quantity <= t.ending_unit)
WHERE c.charge_model NOT IN ('Discount-Percentage', 'Discount-Fixed Amount')
GROUP BY c.id, c.quantity
