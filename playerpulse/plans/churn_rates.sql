-- Reference SQL (DuckDB) of the churn_rates job.
WITH l AS (SELECT '7day' AS horizon, churned_7day AS label FROM players UNION ALL SELECT '30day', churned_30day FROM players)
SELECT horizon, count(label) AS labelled, count(*) FILTER (WHERE label = 1) AS churned,
  CASE WHEN count(label) = 0 THEN NULL ELSE (count(*) FILTER (WHERE label = 1)) / count(label) END AS churn_rate,
  CASE WHEN count(label) = 0 THEN NULL ELSE 1 - (count(*) FILTER (WHERE label = 1)) / count(label) END AS active_rate
FROM l GROUP BY horizon
