-- Reference SQL (DuckDB) of the registration_cohort_churn job.
WITH c AS (
  SELECT date_trunc('month', registration_date)::DATE AS registration_month, segment, churned_7day, churned_30day,
    CASE WHEN isnan(session_frequency_per_week) THEN NULL ELSE session_frequency_per_week END AS freq,
    CASE WHEN isnan(avg_session_duration_min) THEN NULL ELSE avg_session_duration_min END AS dur,
    CASE WHEN isnan(total_playtime_hours) THEN NULL ELSE total_playtime_hours END AS hours,
    CAST(achievement_count AS DOUBLE) AS ach
  FROM players),
e AS (SELECT *, freq / 14 * 25 + dur / 120 * 25 + hours / 200 * 25 + ach / 150 * 25 AS raw FROM c)
SELECT registration_month, segment, count(*) AS players, avg(churned_7day) AS churn_rate_7day,
  avg(churned_30day) AS churn_rate_30day,
  avg(CASE WHEN raw IS NULL THEN NULL WHEN raw < 0 THEN 0.0::DOUBLE WHEN raw > 100 THEN 100.0::DOUBLE ELSE raw END) AS avg_engagement_score
FROM e GROUP BY registration_month, segment
