-- Reference SQL (DuckDB) of the behaviour_change_features job.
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
f AS (
  SELECT *,
    CASE WHEN (freq / 14 * 25 + dur / 120 * 25 + hours / 200 * 25 + ach / 150 * 25) IS NULL THEN NULL WHEN (freq / 14 * 25 + dur / 120 * 25 + hours / 200 * 25 + ach / 150 * 25) < 0 THEN 0.0::DOUBLE WHEN (freq / 14 * 25 + dur / 120 * 25 + hours / 200 * 25 + ach / 150 * 25) > 100 THEN 100.0::DOUBLE ELSE (freq / 14 * 25 + dur / 120 * 25 + hours / 200 * 25 + ach / 150 * 25) END AS engagement_score,
    CASE WHEN (age + 1) = 0 THEN NULL ELSE (hours) / (age + 1) END AS play_intensity,
    freq / 7 AS session_consistency,
    CASE WHEN (hours + 1) = 0 THEN NULL ELSE (ach) / (hours + 1) END AS achievement_velocity,
    exp(-idle / 7) AS recency_score,
    CASE WHEN (hours + 1) = 0 THEN NULL ELSE (spend) / (hours + 1) END AS spending_per_hour,
    CASE WHEN (freq * (age / 7) + 1) = 0 THEN NULL ELSE (spend) / (freq * (age / 7) + 1) END AS spending_per_session,
    CASE WHEN (age / 7 + 1) = 0 THEN NULL ELSE (buys) / (age / 7 + 1) END AS purchase_frequency,
    CASE WHEN (buys + 1) = 0 THEN NULL ELSE (spend) / (buys + 1) END AS avg_transaction_value,
    CASE WHEN spend > 0 THEN 1 ELSE 0 END AS is_spender,
    CASE WHEN spend > -0.01::DOUBLE AND spend <= 0.0::DOUBLE THEN 'Non-Spender' WHEN spend > 0.0::DOUBLE AND spend <= 10.0::DOUBLE THEN 'Minnow' WHEN spend > 10.0::DOUBLE AND spend <= 50.0::DOUBLE THEN 'Dolphin' WHEN spend > 50.0::DOUBLE AND spend <= 100.0::DOUBLE THEN 'Whale' WHEN spend > 100.0::DOUBLE AND spend <= 1000.0::DOUBLE THEN 'Mega-Whale' ELSE NULL END AS spending_tier,
    CASE WHEN friends + 1 <= 0 THEN NULL ELSE ln(friends + 1) END * 50 + CASE WHEN chats + 1 <= 0 THEN NULL ELSE ln(chats + 1) END * 50 AS social_score,
    CASE WHEN (friends + 1) = 0 THEN NULL ELSE (chats) / (friends + 1) END AS chat_per_friend,
    CASE WHEN (hours + 1) = 0 THEN NULL ELSE (friends) / (hours + 1) END AS social_ratio,
    CASE WHEN (friends > 5 OR chats > 50) THEN 1 ELSE 0 END AS is_social,
    CASE WHEN (hours + 1) = 0 THEN NULL ELSE (level) / (hours + 1) END AS leveling_speed,
    ach / 150 AS achievement_completion_rate,
    level / 100 * 60 + (ach / 150) * 40 AS progression_score,
    CASE WHEN age > 0.0::DOUBLE AND age <= 7.0::DOUBLE THEN 'New' WHEN age > 7.0::DOUBLE AND age <= 30.0::DOUBLE THEN 'Early' WHEN age > 30.0::DOUBLE AND age <= 90.0::DOUBLE THEN 'Established' WHEN age > 90.0::DOUBLE AND age <= 180.0::DOUBLE THEN 'Veteran' WHEN age > 180.0::DOUBLE AND age <= 365.0::DOUBLE THEN 'Loyal' ELSE NULL END AS lifecycle_stage,
    1 - exp(-idle / 7) AS inactivity_risk,
    CASE WHEN (age + 1) = 0 THEN NULL ELSE (idle) / (age + 1) END AS activity_decay,
    CASE WHEN idle > -1.0::DOUBLE AND idle <= 1.0::DOUBLE THEN 'Today/Yesterday' WHEN idle > 1.0::DOUBLE AND idle <= 3.0::DOUBLE THEN 'Recent' WHEN idle > 3.0::DOUBLE AND idle <= 7.0::DOUBLE THEN 'Week' WHEN idle > 7.0::DOUBLE AND idle <= 14.0::DOUBLE THEN '2-Weeks' WHEN idle > 14.0::DOUBLE AND idle <= 30.0::DOUBLE THEN 'Month' WHEN idle > 30.0::DOUBLE AND idle <= 365.0::DOUBLE THEN 'Long-Inactive' ELSE NULL END AS last_login_bucket,
    CASE WHEN (freq + 0.1::DOUBLE) = 0 THEN NULL ELSE (7) / (freq + 0.1::DOUBLE) END AS expected_next_login,
    CASE WHEN idle > (CASE WHEN (freq + 0.1::DOUBLE) = 0 THEN NULL ELSE (7) / (freq + 0.1::DOUBLE) END) THEN 1 ELSE 0 END AS overdue_for_login,
    CASE WHEN (spend + 1) = 0 THEN NULL ELSE (CASE WHEN (freq / 14 * 25 + dur / 120 * 25 + hours / 200 * 25 + ach / 150 * 25) IS NULL THEN NULL WHEN (freq / 14 * 25 + dur / 120 * 25 + hours / 200 * 25 + ach / 150 * 25) < 0 THEN 0.0::DOUBLE WHEN (freq / 14 * 25 + dur / 120 * 25 + hours / 200 * 25 + ach / 150 * 25) > 100 THEN 100.0::DOUBLE ELSE (freq / 14 * 25 + dur / 120 * 25 + hours / 200 * 25 + ach / 150 * 25) END) / (spend + 1) END AS engagement_spending_ratio,
    CASE WHEN (freq * (age / 7) * dur / 60 + 1) = 0 THEN NULL ELSE (hours) / (freq * (age / 7) * dur / 60 + 1) END AS activity_consistency,
    CASE WHEN (level + 1) = 0 THEN NULL ELSE (ach) / (level + 1) END AS progression_balance,
    CASE WHEN idle > 7 THEN 1 ELSE 0 END AS risk_inactive, CASE WHEN (CASE WHEN (freq / 14 * 25 + dur / 120 * 25 + hours / 200 * 25 + ach / 150 * 25) IS NULL THEN NULL WHEN (freq / 14 * 25 + dur / 120 * 25 + hours / 200 * 25 + ach / 150 * 25) < 0 THEN 0.0::DOUBLE WHEN (freq / 14 * 25 + dur / 120 * 25 + hours / 200 * 25 + ach / 150 * 25) > 100 THEN 100.0::DOUBLE ELSE (freq / 14 * 25 + dur / 120 * 25 + hours / 200 * 25 + ach / 150 * 25) END) < 30 THEN 1 ELSE 0 END AS risk_low_engagement, CASE WHEN freq < 2 THEN 1 ELSE 0 END AS risk_declining, CASE WHEN friends < 3 THEN 1 ELSE 0 END AS risk_no_friends, CASE WHEN spend = 0 THEN 1 ELSE 0 END AS risk_no_spending, CASE WHEN dur < 15 THEN 1 ELSE 0 END AS risk_short_sessions,
    CAST(CASE WHEN idle > 7 THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN (freq / 14 * 25 + dur / 120 * 25 + hours / 200 * 25 + ach / 150 * 25) IS NULL THEN NULL WHEN (freq / 14 * 25 + dur / 120 * 25 + hours / 200 * 25 + ach / 150 * 25) < 0 THEN 0.0::DOUBLE WHEN (freq / 14 * 25 + dur / 120 * 25 + hours / 200 * 25 + ach / 150 * 25) > 100 THEN 100.0::DOUBLE ELSE (freq / 14 * 25 + dur / 120 * 25 + hours / 200 * 25 + ach / 150 * 25) END) < 30 THEN 1 ELSE 0 END + CASE WHEN freq < 2 THEN 1 ELSE 0 END + CASE WHEN friends < 3 THEN 1 ELSE 0 END + CASE WHEN spend = 0 THEN 1 ELSE 0 END + CASE WHEN dur < 15 THEN 1 ELSE 0 END AS INTEGER) AS total_risk_flags,
    CASE WHEN (CASE WHEN idle > 7 THEN 1 ELSE 0 END + CASE WHEN (CASE WHEN (freq / 14 * 25 + dur / 120 * 25 + hours / 200 * 25 + ach / 150 * 25) IS NULL THEN NULL WHEN (freq / 14 * 25 + dur / 120 * 25 + hours / 200 * 25 + ach / 150 * 25) < 0 THEN 0.0::DOUBLE WHEN (freq / 14 * 25 + dur / 120 * 25 + hours / 200 * 25 + ach / 150 * 25) > 100 THEN 100.0::DOUBLE ELSE (freq / 14 * 25 + dur / 120 * 25 + hours / 200 * 25 + ach / 150 * 25) END) < 30 THEN 1 ELSE 0 END + CASE WHEN freq < 2 THEN 1 ELSE 0 END + CASE WHEN friends < 3 THEN 1 ELSE 0 END + CASE WHEN spend = 0 THEN 1 ELSE 0 END + CASE WHEN dur < 15 THEN 1 ELSE 0 END) >= 3 THEN 1 ELSE 0 END AS high_risk
  FROM c
),
fp AS (SELECT *, CASE WHEN leveling_speed > (SELECT quantile_cont(leveling_speed, 0.75) FROM f) THEN 1 ELSE 0 END AS fast_progressor FROM f)
SELECT player_id, engagement_spending_ratio, activity_consistency, progression_balance FROM fp
