-- Reference SQL (DuckDB) of the roc_auc job.
WITH s AS (
  SELECT '7day' AS horizon, churned_7day AS label, CASE WHEN isnan(churn_probability) THEN NULL ELSE churn_probability END AS score, segment FROM players
  UNION ALL SELECT '30day', churned_30day, CASE WHEN isnan(churn_probability) THEN NULL ELSE churn_probability END, segment FROM players),
u AS (SELECT * FROM s WHERE label IS NOT NULL AND score IS NOT NULL),
h(horizon) AS (VALUES ('7day'), ('30day')),
per AS (SELECT horizon, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM u GROUP BY horizon, score),
cum AS (SELECT *, sum(pos) OVER (PARTITION BY horizon ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pos,
          sum(neg) OVER (PARTITION BY horizon ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_neg,
          sum(pos) OVER (PARTITION BY horizon) AS P, sum(neg) OVER (PARTITION BY horizon) AS N FROM per),
auc AS (SELECT horizon, max(P) AS positives, max(N) AS negatives,
   CASE WHEN max(P) * max(N) > 0 THEN sum(neg * (cum_pos - pos / 2.0::DOUBLE)) / (max(P) * max(N)) END AS roc_auc FROM cum GROUP BY horizon)
SELECT h.horizon, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives, roc_auc FROM h LEFT JOIN auc USING (horizon)
