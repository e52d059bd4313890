-- Latest live version of each subscription.
WITH r AS (
WITH v AS (SELECT * FROM billing_subscription WHERE coalesce(is_deleted, false) = false),
am AS (SELECT * FROM billing_amendment WHERE status = 'Completed' OR status IS NULL),
p AS (SELECT c.id AS charge_id, c.name, c.subscription_id, c.quantity, c.billing_period, c.mrr AS mrr_no_discount,
        a1.contract_effective_date AS a1_contract, v.contract_effective_date AS v_contract, a2.effective_date AS a2_effective
      FROM rate_plan_charge c JOIN v ON v.id = c.subscription_id
      LEFT JOIN am a1 ON a1.subscription_id = v.previous_subscription_id
      LEFT JOIN am a2 ON a2.subscription_id = v.id
      WHERE c.charge_type = 'Recurring'
        AND c.charge_model IN ('Flat Fee Pricing', 'Tiered Pricing', 'Per Unit Pricing', 'Volume Pricing')
        AND (c.effective_end_date > a1.effective_date OR c.effective_end_date IS NULL)),
d AS (SELECT d.id AS discount_charge_id, d.subscription_id AS d_sub, d.name AS discount_name,
        d.effective_start_date AS d_start, d.effective_end_date AS d_end, t.tier, t.discount_percentage, t.discount_amount
      FROM rate_plan_charge d LEFT JOIN rate_plan_charge_tier t ON t.rate_plan_charge_id = d.id
      WHERE d.charge_model IN ('Discount-Percentage', 'Discount-Fixed Amount'))
SELECT p.charge_id, p.name, p.subscription_id, p.quantity, p.billing_period, p.mrr_no_discount,
  d.discount_charge_id, d.discount_name, d.tier,
  CASE p.billing_period
    WHEN 'Month' THEN p.mrr_no_discount * coalesce(d.discount_percentage, 0) * 0.12 + coalesce(d.discount_amount, 0) * 12
    WHEN 'Quarter' THEN p.mrr_no_discount * coalesce(d.discount_percentage, 0) * 0.12 + coalesce(d.discount_amount, 0) * 4
    WHEN 'Annual' THEN p.mrr_no_discount * coalesce(d.discount_percentage, 0) * 0.12 + coalesce(d.discount_amount, 0)
    ELSE 0 END AS impact_x12
FROM p LEFT JOIN d ON d.d_sub = p.subscription_id
  AND (d.d_end IS NULL OR d.d_end > coalesce(p.a1_contract, p.v_contract))
  AND (p.a2_effective IS NULL OR p.a2_effective >= d.d_start)
), pd AS (
SELECT charge_id, name, subscription_id, quantity, billing_period, mrr_no_discount,
  string_agg(discount_name, ',' ORDER BY discount_name COLLATE "binary") AS discounts,
  count(discount_name) AS discount_count, sum(impact_x12) AS impact_x12
FROM r GROUP BY charge_id, name, subscription_id, quantity, billing_period, mrr_no_discount
), am AS (
  SELECT subscription_id, min(effective_date) AS first_date FROM billing_amendment
  WHERE status = 'Completed' OR status IS NULL GROUP BY subscription_id
), sums AS (
  SELECT subscription_id, sum(quantity) AS seats, sum(mrr_no_discount) AS gross, sum(impact_x12) AS impact_x12
  FROM pd GROUP BY subscription_id
), spans AS (
  SELECT v.id, v.previous_subscription_id AS previous_version_id, v.original_id AS subscription_id, v.account_id,
    v.version, v.status, coalesce(a1.first_date, v.contract_effective_date) AS start, a2.first_date AS "end",
    coalesce(s.seats, 0) AS seats, coalesce(s.gross, 0) AS gross_mrr,
    CAST(coalesce(s.impact_x12, 0) AS DOUBLE) / 12 AS discount_impact,
    greatest(coalesce(s.gross, 0) * 12 - coalesce(s.impact_x12, 0), 0) AS mrr_x12
  FROM billing_subscription v
  LEFT JOIN am a1 ON a1.subscription_id = v.previous_subscription_id
  LEFT JOIN am a2 ON a2.subscription_id = v.id
  LEFT JOIN sums s ON s.subscription_id = v.id
  WHERE coalesce(v.is_deleted, false) = false
)
SELECT subscription_id, account_id, id, version, status, start, "end", CAST(mrr_x12 AS DOUBLE) / 12 AS mrr,
  "end" IS NULL AS is_open
FROM (SELECT *, row_number() OVER (PARTITION BY subscription_id
        ORDER BY start DESC, version DESC, id COLLATE "binary" DESC) AS rn FROM spans)
WHERE rn = 1
