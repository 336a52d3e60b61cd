-- Reference SQL (DuckDB) of the churn_by_segment job.
SELECT segment, count(churned_7day) AS labelled, avg(churned_7day) * 100 AS churn_rate_pct
FROM players WHERE segment IS NOT NULL GROUP BY segment
