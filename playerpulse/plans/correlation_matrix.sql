-- Reference SQL (DuckDB) of the correlation_matrix job.
WITH w AS (SELECT row_number() OVER () AS rid, CASE WHEN isnan(CAST(days_since_registration AS DOUBLE)) THEN NULL ELSE CAST(days_since_registration AS DOUBLE) END AS days_since_registration, CASE WHEN isnan(CAST(total_playtime_hours AS DOUBLE)) THEN NULL ELSE CAST(total_playtime_hours AS DOUBLE) END AS total_playtime_hours, CASE WHEN isnan(CAST(session_frequency_per_week AS DOUBLE)) THEN NULL ELSE CAST(session_frequency_per_week AS DOUBLE) END AS session_frequency_per_week, CASE WHEN isnan(CAST(avg_session_duration_min AS DOUBLE)) THEN NULL ELSE CAST(avg_session_duration_min AS DOUBLE) END AS avg_session_duration_min, CASE WHEN isnan(CAST(total_spending_usd AS DOUBLE)) THEN NULL ELSE CAST(total_spending_usd AS DOUBLE) END AS total_spending_usd, CASE WHEN isnan(CAST(days_since_last_login AS DOUBLE)) THEN NULL ELSE CAST(days_since_last_login AS DOUBLE) END AS days_since_last_login, CASE WHEN isnan(CAST(achievement_count AS DOUBLE)) THEN NULL ELSE CAST(achievement_count AS DOUBLE) END AS achievement_count, CASE WHEN isnan(CAST(friend_count AS DOUBLE)) THEN NULL ELSE CAST(friend_count AS DOUBLE) END AS friend_count, CASE WHEN isnan(CAST(chat_messages_sent AS DOUBLE)) THEN NULL ELSE CAST(chat_messages_sent AS DOUBLE) END AS chat_messages_sent, CASE WHEN isnan(CAST(in_game_purchases_count AS DOUBLE)) THEN NULL ELSE CAST(in_game_purchases_count AS DOUBLE) END AS in_game_purchases_count, CASE WHEN isnan(CAST(level_reached AS DOUBLE)) THEN NULL ELSE CAST(level_reached AS DOUBLE) END AS level_reached, CASE WHEN isnan(CAST(churn_probability AS DOUBLE)) THEN NULL ELSE CAST(churn_probability AS DOUBLE) END AS churn_probability, CASE WHEN isnan(CAST(churned_7day AS DOUBLE)) THEN NULL ELSE CAST(churned_7day AS DOUBLE) END AS churned_7day, CASE WHEN isnan(CAST(churned_30day AS DOUBLE)) THEN NULL ELSE CAST(churned_30day AS DOUBLE) END AS churned_30day FROM players),
l AS (UNPIVOT w ON days_since_registration, total_playtime_hours, session_frequency_per_week, avg_session_duration_min, total_spending_usd, days_since_last_login, achievement_count, friend_count, chat_messages_sent, in_game_purchases_count, level_reached, churn_probability, churned_7day, churned_30day INTO NAME col VALUE v),
names(col) AS (VALUES ('days_since_registration'), ('total_playtime_hours'), ('session_frequency_per_week'), ('avg_session_duration_min'), ('total_spending_usd'), ('days_since_last_login'), ('achievement_count'), ('friend_count'), ('chat_messages_sent'), ('in_game_purchases_count'), ('level_reached'), ('churn_probability'), ('churned_7day'), ('churned_30day')),
pairs AS (SELECT a.col AS column_a, b.col AS column_b, count(*) AS n,
            covar_samp(a.v, b.v) AS cv, stddev_samp(a.v) AS sa, stddev_samp(b.v) AS sb
          FROM l a JOIN l b ON a.rid = b.rid GROUP BY a.col, b.col),
grid AS (SELECT a.col AS column_a, b.col AS column_b FROM names a, names b),
cm AS (SELECT g.column_a, g.column_b, coalesce(p.n, 0) AS pairs,
  CASE WHEN coalesce(p.n, 0) < 2 OR p.sa = 0 OR p.sb = 0 OR p.sa IS NULL OR p.sb IS NULL THEN NULL
       WHEN g.column_a = g.column_b THEN 1.0::DOUBLE
       ELSE greatest(-1.0::DOUBLE, least(1.0::DOUBLE, p.cv / (p.sa * p.sb))) END AS correlation
  FROM grid g LEFT JOIN pairs p ON g.column_a = p.column_a AND g.column_b = p.column_b)
SELECT column_a, column_b, pairs, correlation FROM cm
