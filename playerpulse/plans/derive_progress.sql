-- Reference SQL (DuckDB) of the derive_progress job.
WITH c AS (
  SELECT *,
    CAST(days_since_registration AS DOUBLE) AS age,
    CASE WHEN isnan(total_playtime_hours) THEN NULL ELSE total_playtime_hours END AS hours,
    CASE WHEN isnan(session_frequency_per_week) THEN NULL ELSE session_frequency_per_week END AS freq,
    CASE WHEN isnan(avg_session_duration_min) THEN NULL ELSE avg_session_duration_min END AS dur,
    CASE WHEN isnan(total_spending_usd) THEN NULL ELSE total_spending_usd END AS spend,
    CAST(days_since_last_login AS DOUBLE) AS idle,
    CAST(achievement_count AS DOUBLE) AS ach,
    CAST(friend_count AS DOUBLE) AS friends,
    CAST(chat_messages_sent AS DOUBLE) AS chats,
    CAST(in_game_purchases_count AS DOUBLE) AS buys,
    CAST(level_reached AS DOUBLE) AS level,
    CASE WHEN isnan(churn_probability) THEN NULL ELSE churn_probability END AS prob
  FROM players
)
SELECT player_id,
  CAST(CASE segment WHEN 'Casual' THEN 45 WHEN 'Regular' THEN 75 WHEN 'Hardcore' THEN 112 WHEN 'Whale' THEN 97 ELSE NULL END AS INTEGER) AS derived_achievement_count,
  CAST(CASE WHEN hours IS NULL THEN NULL ELSE least(100, floor(hours / 2)) END AS INTEGER) AS derived_level_reached,
  CAST(CASE WHEN spend IS NULL THEN NULL WHEN spend = 0 THEN 0 ELSE greatest(1, floor(spend / 15)) END AS INTEGER) AS derived_purchases_count
FROM c
