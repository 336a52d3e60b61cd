-- Reference SQL (DuckDB) of the validate_batch_requests job.
SELECT batch_id,
  CASE WHEN players IS NULL THEN NULL ELSE CAST(len(players) AS INTEGER) END AS records,
  CASE WHEN players IS NULL THEN NULL ELSE CAST(len(list_filter(players, lambda r: r IS NULL OR len(list_filter([CASE WHEN r.segment IS NOT NULL AND r.segment IN ('Casual', 'Regular', 'Hardcore', 'Whale') THEN NULL ELSE 'segment' END,
      CASE WHEN coalesce((CAST(r.total_playtime_hours AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(r.total_playtime_hours AS DOUBLE)) AND CAST(r.total_playtime_hours AS DOUBLE) >= 0), false) THEN NULL ELSE 'total_playtime_hours' END,
      CASE WHEN coalesce((CAST(r.session_frequency_per_week AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(r.session_frequency_per_week AS DOUBLE)) AND CAST(r.session_frequency_per_week AS DOUBLE) >= 0 AND CAST(r.session_frequency_per_week AS DOUBLE) <= 50), false) THEN NULL ELSE 'session_frequency_per_week' END,
      CASE WHEN coalesce((CAST(r.avg_session_duration_min AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(r.avg_session_duration_min AS DOUBLE)) AND CAST(r.avg_session_duration_min AS DOUBLE) >= 0), false) THEN NULL ELSE 'avg_session_duration_min' END,
      CASE WHEN coalesce((CAST(r.total_spending_usd AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(r.total_spending_usd AS DOUBLE)) AND CAST(r.total_spending_usd AS DOUBLE) >= 0), false) THEN NULL ELSE 'total_spending_usd' END,
      CASE WHEN coalesce((CAST(r.in_game_purchases_count AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(r.in_game_purchases_count AS DOUBLE)) AND CAST(r.in_game_purchases_count AS DOUBLE) >= 0), false) THEN NULL ELSE 'in_game_purchases_count' END,
      CASE WHEN coalesce((CAST(r.days_since_registration AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(r.days_since_registration AS DOUBLE)) AND CAST(r.days_since_registration AS DOUBLE) >= 1), false) THEN NULL ELSE 'days_since_registration' END,
      CASE WHEN coalesce((CAST(r.days_since_last_login AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(r.days_since_last_login AS DOUBLE)) AND CAST(r.days_since_last_login AS DOUBLE) >= 0), false) THEN NULL ELSE 'days_since_last_login' END,
      CASE WHEN coalesce((CAST(r.achievement_count AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(r.achievement_count AS DOUBLE)) AND CAST(r.achievement_count AS DOUBLE) >= 0 AND CAST(r.achievement_count AS DOUBLE) <= 150), false) THEN NULL ELSE 'achievement_count' END,
      CASE WHEN coalesce((CAST(r.level_reached AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(r.level_reached AS DOUBLE)) AND CAST(r.level_reached AS DOUBLE) >= 1 AND CAST(r.level_reached AS DOUBLE) <= 100), false) THEN NULL ELSE 'level_reached' END,
      CASE WHEN coalesce((CAST(r.friend_count AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(r.friend_count AS DOUBLE)) AND CAST(r.friend_count AS DOUBLE) >= 0), false) THEN NULL ELSE 'friend_count' END,
      CASE WHEN coalesce((CAST(r.chat_messages_sent AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(r.chat_messages_sent AS DOUBLE)) AND CAST(r.chat_messages_sent AS DOUBLE) >= 0), false) THEN NULL ELSE 'chat_messages_sent' END], lambda x: x IS NOT NULL)) > 0)) AS INTEGER) END AS invalid_records,
  reason IS NULL AS accepted, reason
FROM (SELECT *, CASE WHEN players IS NULL THEN 'missing_list' WHEN len(players) > 1000 THEN 'too_many_records'
       WHEN len(list_filter(players, lambda r: r IS NULL OR len(list_filter([CASE WHEN r.segment IS NOT NULL AND r.segment IN ('Casual', 'Regular', 'Hardcore', 'Whale') THEN NULL ELSE 'segment' END,
      CASE WHEN coalesce((CAST(r.total_playtime_hours AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(r.total_playtime_hours AS DOUBLE)) AND CAST(r.total_playtime_hours AS DOUBLE) >= 0), false) THEN NULL ELSE 'total_playtime_hours' END,
      CASE WHEN coalesce((CAST(r.session_frequency_per_week AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(r.session_frequency_per_week AS DOUBLE)) AND CAST(r.session_frequency_per_week AS DOUBLE) >= 0 AND CAST(r.session_frequency_per_week AS DOUBLE) <= 50), false) THEN NULL ELSE 'session_frequency_per_week' END,
      CASE WHEN coalesce((CAST(r.avg_session_duration_min AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(r.avg_session_duration_min AS DOUBLE)) AND CAST(r.avg_session_duration_min AS DOUBLE) >= 0), false) THEN NULL ELSE 'avg_session_duration_min' END,
      CASE WHEN coalesce((CAST(r.total_spending_usd AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(r.total_spending_usd AS DOUBLE)) AND CAST(r.total_spending_usd AS DOUBLE) >= 0), false) THEN NULL ELSE 'total_spending_usd' END,
      CASE WHEN coalesce((CAST(r.in_game_purchases_count AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(r.in_game_purchases_count AS DOUBLE)) AND CAST(r.in_game_purchases_count AS DOUBLE) >= 0), false) THEN NULL ELSE 'in_game_purchases_count' END,
      CASE WHEN coalesce((CAST(r.days_since_registration AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(r.days_since_registration AS DOUBLE)) AND CAST(r.days_since_registration AS DOUBLE) >= 1), false) THEN NULL ELSE 'days_since_registration' END,
      CASE WHEN coalesce((CAST(r.days_since_last_login AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(r.days_since_last_login AS DOUBLE)) AND CAST(r.days_since_last_login AS DOUBLE) >= 0), false) THEN NULL ELSE 'days_since_last_login' END,
      CASE WHEN coalesce((CAST(r.achievement_count AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(r.achievement_count AS DOUBLE)) AND CAST(r.achievement_count AS DOUBLE) >= 0 AND CAST(r.achievement_count AS DOUBLE) <= 150), false) THEN NULL ELSE 'achievement_count' END,
      CASE WHEN coalesce((CAST(r.level_reached AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(r.level_reached AS DOUBLE)) AND CAST(r.level_reached AS DOUBLE) >= 1 AND CAST(r.level_reached AS DOUBLE) <= 100), false) THEN NULL ELSE 'level_reached' END,
      CASE WHEN coalesce((CAST(r.friend_count AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(r.friend_count AS DOUBLE)) AND CAST(r.friend_count AS DOUBLE) >= 0), false) THEN NULL ELSE 'friend_count' END,
      CASE WHEN coalesce((CAST(r.chat_messages_sent AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(r.chat_messages_sent AS DOUBLE)) AND CAST(r.chat_messages_sent AS DOUBLE) >= 0), false) THEN NULL ELSE 'chat_messages_sent' END], lambda x: x IS NOT NULL)) > 0)) > 0 THEN 'invalid_records' ELSE NULL END AS reason
      FROM batch_requests) b
