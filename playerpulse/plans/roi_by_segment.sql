-- Reference SQL (DuckDB) of the roi_by_segment job.
WITH p AS (SELECT segment, churned_7day AS label, CASE WHEN isnan(churn_probability) THEN NULL ELSE churn_probability END AS score FROM players WHERE segment IS NOT NULL),
g AS (SELECT segment,
   count(*) FILTER (WHERE label = 1 AND score > 0.5::DOUBLE) AS tp,
   count(*) FILTER (WHERE label = 0 AND score > 0.5::DOUBLE) AS fp,
   count(*) FILTER (WHERE label = 1 AND score IS NOT NULL AND NOT score > 0.5::DOUBLE) AS fn
   FROM p GROUP BY segment)
SELECT segment, tp, fp, fn, tp + fp AS retention_attempts, tp * 0.3::DOUBLE * 50 - (tp + fp) * 5.0::DOUBLE AS net_value,
  CASE WHEN (tp + fp) = 0 THEN 0.0::DOUBLE ELSE (tp * 0.3::DOUBLE * 50 - (tp + fp) * 5.0::DOUBLE) / ((tp + fp) * 5.0::DOUBLE) * 100 END AS roi_percent
FROM g
