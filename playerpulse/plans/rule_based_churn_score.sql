-- Reference SQL (DuckDB) of the rule_based_churn_score job.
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
SELECT player_id, CASE WHEN ((CASE segment WHEN 'Casual' THEN 0.35::DOUBLE WHEN 'Regular' THEN 0.20::DOUBLE WHEN 'Hardcore' THEN 0.10::DOUBLE WHEN 'Whale' THEN 0.08::DOUBLE ELSE NULL END) IS NULL OR segment IS NULL OR freq IS NULL OR dur IS NULL OR hours IS NULL OR ach IS NULL OR friends IS NULL OR idle IS NULL OR age IS NULL OR spend IS NULL) THEN NULL ELSE floor(greatest(0.0::DOUBLE, least(0.95::DOUBLE, (CASE segment WHEN 'Casual' THEN 0.35::DOUBLE WHEN 'Regular' THEN 0.20::DOUBLE WHEN 'Hardcore' THEN 0.10::DOUBLE WHEN 'Whale' THEN 0.08::DOUBLE ELSE NULL END) + least(idle / 14 * 0.5::DOUBLE, 0.5::DOUBLE) + (CASE WHEN age < 30 THEN 0.15::DOUBLE ELSE 0.0::DOUBLE END) - (least(1.0::DOUBLE, freq / 14 * 0.3::DOUBLE + dur / 120 * 0.2::DOUBLE + hours / 200 * 0.2::DOUBLE + (ach / 150) * 0.15::DOUBLE + least(friends / 20, 1.0::DOUBLE) * 0.15::DOUBLE)) * 0.3::DOUBLE - least(spend / 500 * 0.2::DOUBLE, 0.2::DOUBLE))) * 10000 + 0.5::DOUBLE) / 10000 END AS churn_score FROM c
