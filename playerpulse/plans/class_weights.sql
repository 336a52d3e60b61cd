-- Reference SQL (DuckDB) of the class_weights job.
WITH l AS (SELECT '7day' AS horizon, churned_7day AS label FROM players UNION ALL SELECT '30day', churned_30day FROM players),
h(horizon) AS (VALUES ('7day'), ('30day')),
g AS (SELECT horizon, count(*) FILTER (WHERE label = 0) AS negatives, count(*) FILTER (WHERE label = 1) AS positives FROM l WHERE label IS NOT NULL GROUP BY horizon)
SELECT h.horizon, coalesce(negatives, 0) AS negatives, coalesce(positives, 0) AS positives,
  CASE WHEN coalesce(positives, 0) = 0 THEN NULL ELSE negatives / positives END AS positive_weight FROM h LEFT JOIN g USING (horizon)
