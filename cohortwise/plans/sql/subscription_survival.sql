-- Kaplan-Meier survival of subscriptions by start year, as of 1 July 2025.
WITH live AS (SELECT * FROM billing_subscription WHERE coalesce(is_deleted, false) = false
), starts AS (
  SELECT original_id, min(contract_effective_date) AS start FROM live WHERE version = 1 GROUP BY ALL HAVING min(contract_effective_date) <= DATE '2025-07-01'
), subs AS (
  SELECT s.original_id, s.start, (SELECT min(a.effective_date) FROM billing_amendment a JOIN live v ON v.id = a.subscription_id
    WHERE v.original_id = s.original_id AND a.type = 'Cancellation' AND coalesce(a.status, 'Completed') = 'Completed'
      AND a.effective_date BETWEEN s.start AND DATE '2025-07-01') AS lost_on FROM starts s
), ages AS (SELECT year(start) AS start_year, coalesce(lost_on, DATE '2025-07-01') - start AS days, lost_on IS NOT NULL AS lost FROM subs
), steps AS (
  SELECT start_year, days, count_if(lost) AS lost, (SELECT count(*) FROM ages b WHERE b.start_year = a.start_year AND b.days >= a.days) AS at_risk
  FROM ages a GROUP BY ALL HAVING count_if(lost) > 0)
SELECT CAST(start_year AS INT) AS start_year, CAST(days AS INT) AS days, at_risk, lost,
  (SELECT product(1 - t.lost / t.at_risk) FROM steps t WHERE t.start_year = s.start_year AND t.days <= s.days) AS survival
FROM steps s
