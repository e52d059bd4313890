-- Net and gross revenue retention by the month in which an account first paid.
WITH m AS (SELECT * FROM {account_mrr_by_month} WHERE mrr > 0
), bases AS (SELECT account_id, min(as_of) AS cohort_month, arg_min(mrr, as_of) AS base FROM m GROUP BY account_id
), cohorts AS (SELECT cohort_month, sum(base) AS base_mrr FROM bases GROUP BY cohort_month
), months AS (SELECT CAST(range AS DATE) AS as_of FROM range(DATE '2021-01-01', DATE '2025-07-02', INTERVAL 1 MONTH)
), kept AS (
  SELECT cohort_month, as_of, count(*) AS accounts, sum(mrr) AS mrr, sum(least(mrr, base)) AS gross
  FROM m JOIN bases USING (account_id) GROUP BY ALL)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, d.as_of) AS INT) AS months_since, coalesce(k.accounts, 0) AS accounts,
  c.base_mrr, coalesce(k.mrr, 0) AS mrr, coalesce(k.mrr, 0) / c.base_mrr AS net_retention, coalesce(k.gross, 0) / c.base_mrr AS gross_retention
FROM cohorts c JOIN months d ON d.as_of >= c.cohort_month LEFT JOIN kept k ON k.cohort_month = c.cohort_month AND k.as_of = d.as_of
