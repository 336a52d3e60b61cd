-- Reference SQL (DuckDB) of the risk_level job.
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
SELECT player_id, churn_probability, CASE WHEN prob IS NULL THEN NULL WHEN prob >= 0.8::DOUBLE THEN 'Critical' WHEN prob >= 0.6::DOUBLE THEN 'High' WHEN prob >= 0.3::DOUBLE THEN 'Medium' ELSE 'Low' END AS risk_level FROM c
