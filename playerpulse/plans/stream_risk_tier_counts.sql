-- Reference SQL (DuckDB) of the stream_risk_tier_counts job.
WITH d AS (SELECT DISTINCT ON (request_id) * FROM score_requests ORDER BY request_id),
v AS (SELECT * FROM d WHERE len(list_filter([CASE WHEN segment IS NOT NULL AND segment IN ('Casual', 'Regular', 'Hardcore', 'Whale') THEN NULL ELSE 'segment' END,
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
      CASE WHEN coalesce((CAST(chat_messages_sent AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(chat_messages_sent AS DOUBLE)) AND CAST(chat_messages_sent AS DOUBLE) >= 0), false) THEN NULL ELSE 'chat_messages_sent' END], lambda x: x IS NOT NULL)) = 0),
c AS (
  SELECT *,
    CAST(days_since_registration AS DOUBLE) AS age,
    total_playtime_hours AS hours, session_frequency_per_week AS freq, avg_session_duration_min AS dur,
    total_spending_usd AS spend, CAST(days_since_last_login AS DOUBLE) AS idle, CAST(achievement_count AS DOUBLE) AS ach,
    CAST(friend_count AS DOUBLE) AS friends
  FROM v),
r AS (SELECT *, CASE WHEN ((CASE segment WHEN 'Casual' THEN 0.35::DOUBLE WHEN 'Regular' THEN 0.20::DOUBLE WHEN 'Hardcore' THEN 0.10::DOUBLE WHEN 'Whale' THEN 0.08::DOUBLE ELSE NULL END) IS NULL OR segment IS NULL OR freq IS NULL OR dur IS NULL OR hours IS NULL OR ach IS NULL OR friends IS NULL OR idle IS NULL OR age IS NULL OR spend IS NULL) THEN NULL ELSE floor(greatest(0.0::DOUBLE, least(0.95::DOUBLE, (CASE segment WHEN 'Casual' THEN 0.35::DOUBLE WHEN 'Regular' THEN 0.20::DOUBLE WHEN 'Hardcore' THEN 0.10::DOUBLE WHEN 'Whale' THEN 0.08::DOUBLE ELSE NULL END) + least(idle / 14 * 0.5::DOUBLE, 0.5::DOUBLE) + (CASE WHEN age < 30 THEN 0.15::DOUBLE ELSE 0.0::DOUBLE END) - (least(1.0::DOUBLE, freq / 14 * 0.3::DOUBLE + dur / 120 * 0.2::DOUBLE + hours / 200 * 0.2::DOUBLE + (ach / 150) * 0.15::DOUBLE + least(friends / 20, 1.0::DOUBLE) * 0.15::DOUBLE)) * 0.3::DOUBLE - least(spend / 500 * 0.2::DOUBLE, 0.2::DOUBLE))) * 10000 + 0.5::DOUBLE) / 10000 END AS churn_score FROM c),
t AS (SELECT *, CASE WHEN churn_score IS NULL THEN NULL WHEN churn_score >= 0.8::DOUBLE THEN 'Critical' WHEN churn_score >= 0.6::DOUBLE THEN 'High' WHEN churn_score >= 0.3::DOUBLE THEN 'Medium' ELSE 'Low' END AS risk_level FROM r)
SELECT segment, risk_level, count(*) AS requests, count(DISTINCT player_id) AS distinct_players, avg(churn_score) AS avg_churn_score
FROM t GROUP BY segment, risk_level
