-- Reference SQL (DuckDB) of the campaign_roi job.
WITH s AS (
  SELECT '7day' AS horizon, churned_7day AS label, CASE WHEN isnan(churn_probability) THEN NULL ELSE churn_probability END AS score, segment FROM players
  UNION ALL SELECT '30day', churned_30day, CASE WHEN isnan(churn_probability) THEN NULL ELSE churn_probability END, segment FROM players),
u AS (SELECT * FROM s WHERE label IS NOT NULL AND score IS NOT NULL),
h(horizon) AS (VALUES ('7day'), ('30day')),
cnt AS (SELECT h.horizon,
    count(u.label) FILTER (WHERE u.label = 0 AND NOT u.score > 0.5::DOUBLE) AS tn,
    count(u.label) FILTER (WHERE u.label = 0 AND u.score > 0.5::DOUBLE) AS fp,
    count(u.label) FILTER (WHERE u.label = 1 AND NOT u.score > 0.5::DOUBLE) AS fn,
    count(u.label) FILTER (WHERE u.label = 1 AND u.score > 0.5::DOUBLE) AS tp
  FROM h LEFT JOIN u ON u.horizon = h.horizon GROUP BY h.horizon)
SELECT horizon, tp + fp AS retention_attempts, tp * 0.3::DOUBLE AS churners_saved, tp * 0.3::DOUBLE * 50 AS value_saved,
  (tp + fp) * 5.0::DOUBLE AS total_retention_cost, tp * 0.3::DOUBLE * 50 - (tp + fp) * 5.0::DOUBLE AS net_value,
  CASE WHEN (tp + fp) = 0 THEN 0.0::DOUBLE ELSE (tp * 0.3::DOUBLE * 50 - (tp + fp) * 5.0::DOUBLE) / ((tp + fp) * 5.0::DOUBLE) * 100 END AS roi_percent, fn * 50.0::DOUBLE AS opportunity_cost,
  CASE WHEN tp + fn = 0 THEN NULL ELSE tp * 100.0::DOUBLE / (tp + fn) END AS churners_caught_pct FROM cnt
