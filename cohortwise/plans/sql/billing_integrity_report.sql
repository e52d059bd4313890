-- Counts of export defects in the billing tables.
SELECT 'charge_without_version' AS "check",
  (SELECT count(*) FROM rate_plan_charge WHERE subscription_id NOT IN (SELECT id FROM billing_subscription)) AS rows
UNION ALL SELECT 'amendment_without_version',
  (SELECT count(*) FROM billing_amendment WHERE subscription_id NOT IN (SELECT id FROM billing_subscription))
UNION ALL SELECT 'broken_chain',
  (SELECT count(*) FROM billing_subscription WHERE previous_subscription_id IS NOT NULL
     AND previous_subscription_id NOT IN (SELECT id FROM billing_subscription))
UNION ALL SELECT 'version_with_several_closing_amendments',
  (SELECT count(*) FROM billing_subscription WHERE id IN
     (SELECT subscription_id FROM billing_amendment GROUP BY subscription_id HAVING count(*) >= 2))
UNION ALL SELECT 'version_without_charge',
  (SELECT count(*) FROM billing_subscription WHERE id NOT IN (SELECT subscription_id FROM rate_plan_charge))
UNION ALL SELECT 'unhandled_billing_period',
  (SELECT count(*) FROM rate_plan_charge WHERE charge_type = 'Recurring'
     AND charge_model IN ('Flat Fee Pricing', 'Tiered Pricing', 'Per Unit Pricing', 'Volume Pricing')
     AND (billing_period IS NULL OR billing_period NOT IN ('Month', 'Quarter', 'Annual')))
UNION ALL SELECT 'discount_without_tier',
  (SELECT count(*) FROM rate_plan_charge WHERE charge_model IN ('Discount-Percentage', 'Discount-Fixed Amount')
     AND id NOT IN (SELECT rate_plan_charge_id FROM rate_plan_charge_tier))
UNION ALL SELECT 'discount_with_several_tiers',
  (SELECT count(*) FROM rate_plan_charge WHERE charge_model IN ('Discount-Percentage', 'Discount-Fixed Amount')
     AND id IN (SELECT rate_plan_charge_id FROM rate_plan_charge_tier GROUP BY 1 HAVING count(*) >= 2))
UNION ALL SELECT 'uncompleted_amendment',
  (SELECT count(*) FROM billing_amendment WHERE status IS NOT NULL AND status <> 'Completed')
