-- Reference SQL (DuckDB) of the describe_measures job.
WITH w AS (SELECT CASE WHEN isnan(CAST(days_since_registration AS DOUBLE)) THEN NULL ELSE CAST(days_since_registration AS DOUBLE) END AS days_since_registration, CASE WHEN isnan(CAST(total_playtime_hours AS DOUBLE)) THEN NULL ELSE CAST(total_playtime_hours AS DOUBLE) END AS total_playtime_hours, CASE WHEN isnan(CAST(session_frequency_per_week AS DOUBLE)) THEN NULL ELSE CAST(session_frequency_per_week AS DOUBLE) END AS session_frequency_per_week, CASE WHEN isnan(CAST(avg_session_duration_min AS DOUBLE)) THEN NULL ELSE CAST(avg_session_duration_min AS DOUBLE) END AS avg_session_duration_min, CASE WHEN isnan(CAST(total_spending_usd AS DOUBLE)) THEN NULL ELSE CAST(total_spending_usd AS DOUBLE) END AS total_spending_usd, CASE WHEN isnan(CAST(days_since_last_login AS DOUBLE)) THEN NULL ELSE CAST(days_since_last_login AS DOUBLE) END AS days_since_last_login, CASE WHEN isnan(CAST(achievement_count AS DOUBLE)) THEN NULL ELSE CAST(achievement_count AS DOUBLE) END AS achievement_count, CASE WHEN isnan(CAST(friend_count AS DOUBLE)) THEN NULL ELSE CAST(friend_count AS DOUBLE) END AS friend_count, CASE WHEN isnan(CAST(chat_messages_sent AS DOUBLE)) THEN NULL ELSE CAST(chat_messages_sent AS DOUBLE) END AS chat_messages_sent, CASE WHEN isnan(CAST(in_game_purchases_count AS DOUBLE)) THEN NULL ELSE CAST(in_game_purchases_count AS DOUBLE) END AS in_game_purchases_count, CASE WHEN isnan(CAST(level_reached AS DOUBLE)) THEN NULL ELSE CAST(level_reached AS DOUBLE) END AS level_reached, CASE WHEN isnan(CAST(churn_probability AS DOUBLE)) THEN NULL ELSE CAST(churn_probability AS DOUBLE) END AS churn_probability, CASE WHEN isnan(CAST(churned_7day AS DOUBLE)) THEN NULL ELSE CAST(churned_7day AS DOUBLE) END AS churned_7day, CASE WHEN isnan(CAST(churned_30day AS DOUBLE)) THEN NULL ELSE CAST(churned_30day AS DOUBLE) END AS churned_30day FROM players),
l AS (UNPIVOT w ON days_since_registration, total_playtime_hours, session_frequency_per_week, avg_session_duration_min, total_spending_usd, days_since_last_login, achievement_count, friend_count, chat_messages_sent, in_game_purchases_count, level_reached, churn_probability, churned_7day, churned_30day INTO NAME column_name VALUE v),
names(column_name) AS (VALUES ('days_since_registration'), ('total_playtime_hours'), ('session_frequency_per_week'), ('avg_session_duration_min'), ('total_spending_usd'), ('days_since_last_login'), ('achievement_count'), ('friend_count'), ('chat_messages_sent'), ('in_game_purchases_count'), ('level_reached'), ('churn_probability'), ('churned_7day'), ('churned_30day')),
s AS (SELECT column_name, count(v) AS cnt, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS mn,
         quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS mx
      FROM l GROUP BY column_name)
SELECT n.column_name, coalesce(s.cnt, 0) AS count, s.mean, s.std, s.mn AS min, s.p25, s.p50, s.p75, s.mx AS max
FROM names n LEFT JOIN s USING (column_name)
