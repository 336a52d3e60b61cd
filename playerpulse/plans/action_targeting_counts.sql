-- Reference SQL (DuckDB) of the action_targeting_counts job.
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
),
a AS (SELECT segment, unnest(CASE WHEN len(list_filter([
      CASE WHEN idle > 7 THEN 'win_back_offer' END,
      CASE WHEN idle > 3 AND idle <= 7 THEN 'daily_reward_push' END,
      CASE WHEN freq < 3 THEN 'quest_streak' END,
      CASE WHEN spend > 50 AND prob > 0.5::DOUBLE THEN 'vip_manager' END,
      CASE WHEN friends < 3 THEN 'referral_bonus' END], lambda x: x IS NOT NULL)) = 0 THEN ['healthy'] ELSE list_filter([
      CASE WHEN idle > 7 THEN 'win_back_offer' END,
      CASE WHEN idle > 3 AND idle <= 7 THEN 'daily_reward_push' END,
      CASE WHEN freq < 3 THEN 'quest_streak' END,
      CASE WHEN spend > 50 AND prob > 0.5::DOUBLE THEN 'vip_manager' END,
      CASE WHEN friends < 3 THEN 'referral_bonus' END], lambda x: x IS NOT NULL) END) AS action FROM c)
SELECT segment, action, count(*) AS players FROM a GROUP BY segment, action
