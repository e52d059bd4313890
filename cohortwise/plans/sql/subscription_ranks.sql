-- Dense rank of every subscription row within its account by contract date, then name.
SELECT id, account_id,
  CAST(dense_rank() OVER (PARTITION BY account_id ORDER BY contract_effective_date, name COLLATE "binary") AS INTEGER)
    AS subscription_rank
FROM billing_subscription
