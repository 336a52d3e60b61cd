-- Reference SQL (DuckDB) of the label_churn job.
SELECT player_id, days_since_last_login,
  CASE WHEN days_since_last_login IS NULL THEN NULL WHEN days_since_last_login >= 7 THEN 1 ELSE 0 END AS churned_7day,
  CASE WHEN days_since_last_login IS NULL THEN NULL WHEN days_since_last_login >= 30 THEN 1 ELSE 0 END AS churned_30day
FROM players
