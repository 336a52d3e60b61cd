-- Reference SQL (DuckDB) of the threshold_sweep job.
WITH s AS (
  SELECT '7day' AS horizon, churned_7day AS label, CASE WHEN isnan(churn_probability) THEN NULL ELSE churn_probability END AS score, segment FROM players
  UNION ALL SELECT '30day', churned_30day, CASE WHEN isnan(churn_probability) THEN NULL ELSE churn_probability END, segment FROM players),
u AS (SELECT * FROM s WHERE label IS NOT NULL AND score IS NOT NULL),
h(horizon) AS (VALUES ('7day'), ('30day')),
t AS (SELECT k / 20 AS threshold FROM range(1, 20) r(k)),
c2 AS (SELECT u.horizon, t.threshold,
   count(*) FILTER (WHERE label = 0 AND NOT score > t.threshold) AS tn, count(*) FILTER (WHERE label = 0 AND score > t.threshold) AS fp,
   count(*) FILTER (WHERE label = 1 AND NOT score > t.threshold) AS fn, count(*) FILTER (WHERE label = 1 AND score > t.threshold) AS tp
   FROM u, t GROUP BY u.horizon, t.threshold)
SELECT horizon, threshold, tn, fp, fn, tp, CASE WHEN (tp + fp) = 0 THEN 0.0::DOUBLE ELSE (tp) / (tp + fp) END AS precision, CASE WHEN (tp + fn) = 0 THEN 0.0::DOUBLE ELSE (tp) / (tp + fn) END AS recall, CASE WHEN (2 * tp + fp + fn) = 0 THEN 0.0::DOUBLE ELSE (2 * tp) / (2 * tp + fp + fn) END AS f1_score,
  tp * 0.3::DOUBLE * 50 - (tp + fp) * 5.0::DOUBLE AS net_value,
  CASE WHEN (tp + fp) = 0 THEN 0.0::DOUBLE ELSE (tp * 0.3::DOUBLE * 50 - (tp + fp) * 5.0::DOUBLE) / ((tp + fp) * 5.0::DOUBLE) * 100 END AS roi_percent
FROM c2
