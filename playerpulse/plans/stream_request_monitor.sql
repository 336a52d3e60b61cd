-- Reference SQL (DuckDB) of the stream_request_monitor job.
WITH d AS (SELECT DISTINCT ON (request_id) * FROM score_requests ORDER BY request_id),
e AS (SELECT *, len(list_filter([CASE WHEN segment IS NOT NULL AND segment IN ('Casual', 'Regular', 'Hardcore', 'Whale') THEN NULL ELSE 'segment' END,
      CASE WHEN coalesce((CAST(total_playtime_hours AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(total_playtime_hours AS DOUBLE)) AND CAST(total_playtime_hours AS DOUBLE) >= 0), false) THEN NULL ELSE 'total_playtime_hours' END,
      CASE WHEN coalesce((CAST(session_frequency_per_week AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(session_frequency_per_week AS DOUBLE)) AND CAST(session_frequency_per_week AS DOUBLE) >= 0 AND CAST(session_frequency_per_week AS DOUBLE) <= 50), false) THEN NULL ELSE 'session_frequency_per_week' END,
      CASE WHEN coalesce((CAST(avg_session_duration_min AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(avg_session_duration_min AS DOUBLE)) AND CAST(avg_session_duration_min AS DOUBLE) >= 0), false) THEN NULL ELSE 'avg_session_duration_min' END,
      CASE WHEN coalesce((CAST(total_spending_usd AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(total_spending_usd AS DOUBLE)) AND CAST(total_spending_usd AS DOUBLE) >= 0), false) THEN NULL ELSE 'total_spending_usd' END,
      CASE WHEN coalesce((CAST(in_game_purchases_count AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(in_game_purchases_count AS DOUBLE)) AND CAST(in_game_purchases_count AS DOUBLE) >= 0), false) THEN NULL ELSE 'in_game_purchases_count' END,
      CASE WHEN coalesce((CAST(days_since_registration AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(days_since_registration AS DOUBLE)) AND CAST(days_since_registration AS DOUBLE) >= 1), false) THEN NULL ELSE 'days_since_registration' END,
      CASE WHEN coalesce((CAST(days_since_last_login AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(days_since_last_login AS DOUBLE)) AND CAST(days_since_last_login AS DOUBLE) >= 0), false) THEN NULL ELSE 'days_since_last_login' END,
      CASE WHEN coalesce((CAST(achievement_count AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(achievement_count AS DOUBLE)) AND CAST(achievement_count AS DOUBLE) >= 0 AND CAST(achievement_count AS DOUBLE) <= 150), false) THEN NULL ELSE 'achievement_count' END,
      CASE WHEN coalesce((CAST(level_reached AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(level_reached AS DOUBLE)) AND CAST(level_reached AS DOUBLE) >= 1 AND CAST(level_reached AS DOUBLE) <= 100), false) THEN NULL ELSE 'level_reached' END,
      CASE WHEN coalesce((CAST(friend_count AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(friend_count AS DOUBLE)) AND CAST(friend_count AS DOUBLE) >= 0), false) THEN NULL ELSE 'friend_count' END,
      CASE WHEN coalesce((CAST(chat_messages_sent AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(chat_messages_sent AS DOUBLE)) AND CAST(chat_messages_sent AS DOUBLE) >= 0), false) THEN NULL ELSE 'chat_messages_sent' END], lambda x: x IS NOT NULL)) = 0 AS ok FROM d)
SELECT date_trunc('hour', received_at) AS window_start, count(*) AS requests, count(*) FILTER (WHERE ok) AS valid,
  count(*) FILTER (WHERE NOT ok) AS rejected, count(*) FILTER (WHERE player_id IS NULL) AS anonymous,
  count(*) FILTER (WHERE sent_at IS NOT NULL AND epoch(received_at) - epoch(sent_at) > 3600) AS late
FROM e GROUP BY 1
