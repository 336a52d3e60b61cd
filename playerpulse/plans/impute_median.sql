-- Reference SQL (DuckDB) of the impute_median job.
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
fp AS (SELECT *, CASE WHEN leveling_speed > (SELECT quantile_cont(leveling_speed, 0.75) FROM f) THEN 1 ELSE 0 END AS fast_progressor FROM f),
seg AS (
  SELECT segment, CAST(dense_rank() OVER (ORDER BY segment) - 1 AS INTEGER) AS segment_code,
         avg(engagement_score) AS mean_eng, avg(spend) AS mean_spend
  FROM f WHERE segment IS NOT NULL GROUP BY segment
),
eng AS (
  SELECT fp.*, s.segment_code AS segment_encoded,
    CASE WHEN fp.engagement_score > s.mean_eng THEN 1 ELSE 0 END AS above_segment_avg,
    fp.spend - s.mean_spend AS spending_vs_segment
  FROM fp LEFT JOIN seg s ON fp.segment = s.segment
),
m AS (SELECT player_id, CASE WHEN (CAST(days_since_registration AS DOUBLE) IS NULL OR isnan(CAST(days_since_registration AS DOUBLE)) OR isinf(CAST(days_since_registration AS DOUBLE))) THEN NULL ELSE CAST(days_since_registration AS DOUBLE) END AS days_since_registration, CASE WHEN (CAST(total_playtime_hours AS DOUBLE) IS NULL OR isnan(CAST(total_playtime_hours AS DOUBLE)) OR isinf(CAST(total_playtime_hours AS DOUBLE))) THEN NULL ELSE CAST(total_playtime_hours AS DOUBLE) END AS total_playtime_hours, CASE WHEN (CAST(session_frequency_per_week AS DOUBLE) IS NULL OR isnan(CAST(session_frequency_per_week AS DOUBLE)) OR isinf(CAST(session_frequency_per_week AS DOUBLE))) THEN NULL ELSE CAST(session_frequency_per_week AS DOUBLE) END AS session_frequency_per_week, CASE WHEN (CAST(avg_session_duration_min AS DOUBLE) IS NULL OR isnan(CAST(avg_session_duration_min AS DOUBLE)) OR isinf(CAST(avg_session_duration_min AS DOUBLE))) THEN NULL ELSE CAST(avg_session_duration_min AS DOUBLE) END AS avg_session_duration_min, CASE WHEN (CAST(total_spending_usd AS DOUBLE) IS NULL OR isnan(CAST(total_spending_usd AS DOUBLE)) OR isinf(CAST(total_spending_usd AS DOUBLE))) THEN NULL ELSE CAST(total_spending_usd AS DOUBLE) END AS total_spending_usd, CASE WHEN (CAST(days_since_last_login AS DOUBLE) IS NULL OR isnan(CAST(days_since_last_login AS DOUBLE)) OR isinf(CAST(days_since_last_login AS DOUBLE))) THEN NULL ELSE CAST(days_since_last_login AS DOUBLE) END AS days_since_last_login, CASE WHEN (CAST(achievement_count AS DOUBLE) IS NULL OR isnan(CAST(achievement_count AS DOUBLE)) OR isinf(CAST(achievement_count AS DOUBLE))) THEN NULL ELSE CAST(achievement_count AS DOUBLE) END AS achievement_count, CASE WHEN (CAST(friend_count AS DOUBLE) IS NULL OR isnan(CAST(friend_count AS DOUBLE)) OR isinf(CAST(friend_count AS DOUBLE))) THEN NULL ELSE CAST(friend_count AS DOUBLE) END AS friend_count, CASE WHEN (CAST(chat_messages_sent AS DOUBLE) IS NULL OR isnan(CAST(chat_messages_sent AS DOUBLE)) OR isinf(CAST(chat_messages_sent AS DOUBLE))) THEN NULL ELSE CAST(chat_messages_sent AS DOUBLE) END AS chat_messages_sent, CASE WHEN (CAST(in_game_purchases_count AS DOUBLE) IS NULL OR isnan(CAST(in_game_purchases_count AS DOUBLE)) OR isinf(CAST(in_game_purchases_count AS DOUBLE))) THEN NULL ELSE CAST(in_game_purchases_count AS DOUBLE) END AS in_game_purchases_count, CASE WHEN (CAST(level_reached AS DOUBLE) IS NULL OR isnan(CAST(level_reached AS DOUBLE)) OR isinf(CAST(level_reached AS DOUBLE))) THEN NULL ELSE CAST(level_reached AS DOUBLE) END AS level_reached, CASE WHEN (CAST(engagement_score AS DOUBLE) IS NULL OR isnan(CAST(engagement_score AS DOUBLE)) OR isinf(CAST(engagement_score AS DOUBLE))) THEN NULL ELSE CAST(engagement_score AS DOUBLE) END AS engagement_score, CASE WHEN (CAST(play_intensity AS DOUBLE) IS NULL OR isnan(CAST(play_intensity AS DOUBLE)) OR isinf(CAST(play_intensity AS DOUBLE))) THEN NULL ELSE CAST(play_intensity AS DOUBLE) END AS play_intensity, CASE WHEN (CAST(session_consistency AS DOUBLE) IS NULL OR isnan(CAST(session_consistency AS DOUBLE)) OR isinf(CAST(session_consistency AS DOUBLE))) THEN NULL ELSE CAST(session_consistency AS DOUBLE) END AS session_consistency, CASE WHEN (CAST(achievement_velocity AS DOUBLE) IS NULL OR isnan(CAST(achievement_velocity AS DOUBLE)) OR isinf(CAST(achievement_velocity AS DOUBLE))) THEN NULL ELSE CAST(achievement_velocity AS DOUBLE) END AS achievement_velocity, CASE WHEN (CAST(recency_score AS DOUBLE) IS NULL OR isnan(CAST(recency_score AS DOUBLE)) OR isinf(CAST(recency_score AS DOUBLE))) THEN NULL ELSE CAST(recency_score AS DOUBLE) END AS recency_score, CASE WHEN (CAST(spending_per_hour AS DOUBLE) IS NULL OR isnan(CAST(spending_per_hour AS DOUBLE)) OR isinf(CAST(spending_per_hour AS DOUBLE))) THEN NULL ELSE CAST(spending_per_hour AS DOUBLE) END AS spending_per_hour, CASE WHEN (CAST(spending_per_session AS DOUBLE) IS NULL OR isnan(CAST(spending_per_session AS DOUBLE)) OR isinf(CAST(spending_per_session AS DOUBLE))) THEN NULL ELSE CAST(spending_per_session AS DOUBLE) END AS spending_per_session, CASE WHEN (CAST(purchase_frequency AS DOUBLE) IS NULL OR isnan(CAST(purchase_frequency AS DOUBLE)) OR isinf(CAST(purchase_frequency AS DOUBLE))) THEN NULL ELSE CAST(purchase_frequency AS DOUBLE) END AS purchase_frequency, CASE WHEN (CAST(avg_transaction_value AS DOUBLE) IS NULL OR isnan(CAST(avg_transaction_value AS DOUBLE)) OR isinf(CAST(avg_transaction_value AS DOUBLE))) THEN NULL ELSE CAST(avg_transaction_value AS DOUBLE) END AS avg_transaction_value, CASE WHEN (CAST(is_spender AS DOUBLE) IS NULL OR isnan(CAST(is_spender AS DOUBLE)) OR isinf(CAST(is_spender AS DOUBLE))) THEN NULL ELSE CAST(is_spender AS DOUBLE) END AS is_spender, CASE WHEN (CAST(social_score AS DOUBLE) IS NULL OR isnan(CAST(social_score AS DOUBLE)) OR isinf(CAST(social_score AS DOUBLE))) THEN NULL ELSE CAST(social_score AS DOUBLE) END AS social_score, CASE WHEN (CAST(chat_per_friend AS DOUBLE) IS NULL OR isnan(CAST(chat_per_friend AS DOUBLE)) OR isinf(CAST(chat_per_friend AS DOUBLE))) THEN NULL ELSE CAST(chat_per_friend AS DOUBLE) END AS chat_per_friend, CASE WHEN (CAST(social_ratio AS DOUBLE) IS NULL OR isnan(CAST(social_ratio AS DOUBLE)) OR isinf(CAST(social_ratio AS DOUBLE))) THEN NULL ELSE CAST(social_ratio AS DOUBLE) END AS social_ratio, CASE WHEN (CAST(is_social AS DOUBLE) IS NULL OR isnan(CAST(is_social AS DOUBLE)) OR isinf(CAST(is_social AS DOUBLE))) THEN NULL ELSE CAST(is_social AS DOUBLE) END AS is_social, CASE WHEN (CAST(leveling_speed AS DOUBLE) IS NULL OR isnan(CAST(leveling_speed AS DOUBLE)) OR isinf(CAST(leveling_speed AS DOUBLE))) THEN NULL ELSE CAST(leveling_speed AS DOUBLE) END AS leveling_speed, CASE WHEN (CAST(achievement_completion_rate AS DOUBLE) IS NULL OR isnan(CAST(achievement_completion_rate AS DOUBLE)) OR isinf(CAST(achievement_completion_rate AS DOUBLE))) THEN NULL ELSE CAST(achievement_completion_rate AS DOUBLE) END AS achievement_completion_rate, CASE WHEN (CAST(progression_score AS DOUBLE) IS NULL OR isnan(CAST(progression_score AS DOUBLE)) OR isinf(CAST(progression_score AS DOUBLE))) THEN NULL ELSE CAST(progression_score AS DOUBLE) END AS progression_score, CASE WHEN (CAST(fast_progressor AS DOUBLE) IS NULL OR isnan(CAST(fast_progressor AS DOUBLE)) OR isinf(CAST(fast_progressor AS DOUBLE))) THEN NULL ELSE CAST(fast_progressor AS DOUBLE) END AS fast_progressor, CASE WHEN (CAST(inactivity_risk AS DOUBLE) IS NULL OR isnan(CAST(inactivity_risk AS DOUBLE)) OR isinf(CAST(inactivity_risk AS DOUBLE))) THEN NULL ELSE CAST(inactivity_risk AS DOUBLE) END AS inactivity_risk, CASE WHEN (CAST(activity_decay AS DOUBLE) IS NULL OR isnan(CAST(activity_decay AS DOUBLE)) OR isinf(CAST(activity_decay AS DOUBLE))) THEN NULL ELSE CAST(activity_decay AS DOUBLE) END AS activity_decay, CASE WHEN (CAST(expected_next_login AS DOUBLE) IS NULL OR isnan(CAST(expected_next_login AS DOUBLE)) OR isinf(CAST(expected_next_login AS DOUBLE))) THEN NULL ELSE CAST(expected_next_login AS DOUBLE) END AS expected_next_login, CASE WHEN (CAST(overdue_for_login AS DOUBLE) IS NULL OR isnan(CAST(overdue_for_login AS DOUBLE)) OR isinf(CAST(overdue_for_login AS DOUBLE))) THEN NULL ELSE CAST(overdue_for_login AS DOUBLE) END AS overdue_for_login, CASE WHEN (CAST(engagement_spending_ratio AS DOUBLE) IS NULL OR isnan(CAST(engagement_spending_ratio AS DOUBLE)) OR isinf(CAST(engagement_spending_ratio AS DOUBLE))) THEN NULL ELSE CAST(engagement_spending_ratio AS DOUBLE) END AS engagement_spending_ratio, CASE WHEN (CAST(activity_consistency AS DOUBLE) IS NULL OR isnan(CAST(activity_consistency AS DOUBLE)) OR isinf(CAST(activity_consistency AS DOUBLE))) THEN NULL ELSE CAST(activity_consistency AS DOUBLE) END AS activity_consistency, CASE WHEN (CAST(progression_balance AS DOUBLE) IS NULL OR isnan(CAST(progression_balance AS DOUBLE)) OR isinf(CAST(progression_balance AS DOUBLE))) THEN NULL ELSE CAST(progression_balance AS DOUBLE) END AS progression_balance, CASE WHEN (CAST(risk_inactive AS DOUBLE) IS NULL OR isnan(CAST(risk_inactive AS DOUBLE)) OR isinf(CAST(risk_inactive AS DOUBLE))) THEN NULL ELSE CAST(risk_inactive AS DOUBLE) END AS risk_inactive, CASE WHEN (CAST(risk_low_engagement AS DOUBLE) IS NULL OR isnan(CAST(risk_low_engagement AS DOUBLE)) OR isinf(CAST(risk_low_engagement AS DOUBLE))) THEN NULL ELSE CAST(risk_low_engagement AS DOUBLE) END AS risk_low_engagement, CASE WHEN (CAST(risk_declining AS DOUBLE) IS NULL OR isnan(CAST(risk_declining AS DOUBLE)) OR isinf(CAST(risk_declining AS DOUBLE))) THEN NULL ELSE CAST(risk_declining AS DOUBLE) END AS risk_declining, CASE WHEN (CAST(risk_no_friends AS DOUBLE) IS NULL OR isnan(CAST(risk_no_friends AS DOUBLE)) OR isinf(CAST(risk_no_friends AS DOUBLE))) THEN NULL ELSE CAST(risk_no_friends AS DOUBLE) END AS risk_no_friends, CASE WHEN (CAST(risk_no_spending AS DOUBLE) IS NULL OR isnan(CAST(risk_no_spending AS DOUBLE)) OR isinf(CAST(risk_no_spending AS DOUBLE))) THEN NULL ELSE CAST(risk_no_spending AS DOUBLE) END AS risk_no_spending, CASE WHEN (CAST(risk_short_sessions AS DOUBLE) IS NULL OR isnan(CAST(risk_short_sessions AS DOUBLE)) OR isinf(CAST(risk_short_sessions AS DOUBLE))) THEN NULL ELSE CAST(risk_short_sessions AS DOUBLE) END AS risk_short_sessions, CASE WHEN (CAST(total_risk_flags AS DOUBLE) IS NULL OR isnan(CAST(total_risk_flags AS DOUBLE)) OR isinf(CAST(total_risk_flags AS DOUBLE))) THEN NULL ELSE CAST(total_risk_flags AS DOUBLE) END AS total_risk_flags, CASE WHEN (CAST(high_risk AS DOUBLE) IS NULL OR isnan(CAST(high_risk AS DOUBLE)) OR isinf(CAST(high_risk AS DOUBLE))) THEN NULL ELSE CAST(high_risk AS DOUBLE) END AS high_risk, CASE WHEN (CAST(segment_encoded AS DOUBLE) IS NULL OR isnan(CAST(segment_encoded AS DOUBLE)) OR isinf(CAST(segment_encoded AS DOUBLE))) THEN NULL ELSE CAST(segment_encoded AS DOUBLE) END AS segment_encoded, CASE WHEN (CAST(above_segment_avg AS DOUBLE) IS NULL OR isnan(CAST(above_segment_avg AS DOUBLE)) OR isinf(CAST(above_segment_avg AS DOUBLE))) THEN NULL ELSE CAST(above_segment_avg AS DOUBLE) END AS above_segment_avg, CASE WHEN (CAST(spending_vs_segment AS DOUBLE) IS NULL OR isnan(CAST(spending_vs_segment AS DOUBLE)) OR isinf(CAST(spending_vs_segment AS DOUBLE))) THEN NULL ELSE CAST(spending_vs_segment AS DOUBLE) END AS spending_vs_segment, churned_7day AS label FROM eng),
med AS (SELECT quantile_cont(days_since_registration, 0.5) AS days_since_registration, quantile_cont(total_playtime_hours, 0.5) AS total_playtime_hours, quantile_cont(session_frequency_per_week, 0.5) AS session_frequency_per_week, quantile_cont(avg_session_duration_min, 0.5) AS avg_session_duration_min, quantile_cont(total_spending_usd, 0.5) AS total_spending_usd, quantile_cont(days_since_last_login, 0.5) AS days_since_last_login, quantile_cont(achievement_count, 0.5) AS achievement_count, quantile_cont(friend_count, 0.5) AS friend_count, quantile_cont(chat_messages_sent, 0.5) AS chat_messages_sent, quantile_cont(in_game_purchases_count, 0.5) AS in_game_purchases_count, quantile_cont(level_reached, 0.5) AS level_reached, quantile_cont(engagement_score, 0.5) AS engagement_score, quantile_cont(play_intensity, 0.5) AS play_intensity, quantile_cont(session_consistency, 0.5) AS session_consistency, quantile_cont(achievement_velocity, 0.5) AS achievement_velocity, quantile_cont(recency_score, 0.5) AS recency_score, quantile_cont(spending_per_hour, 0.5) AS spending_per_hour, quantile_cont(spending_per_session, 0.5) AS spending_per_session, quantile_cont(purchase_frequency, 0.5) AS purchase_frequency, quantile_cont(avg_transaction_value, 0.5) AS avg_transaction_value, quantile_cont(is_spender, 0.5) AS is_spender, quantile_cont(social_score, 0.5) AS social_score, quantile_cont(chat_per_friend, 0.5) AS chat_per_friend, quantile_cont(social_ratio, 0.5) AS social_ratio, quantile_cont(is_social, 0.5) AS is_social, quantile_cont(leveling_speed, 0.5) AS leveling_speed, quantile_cont(achievement_completion_rate, 0.5) AS achievement_completion_rate, quantile_cont(progression_score, 0.5) AS progression_score, quantile_cont(fast_progressor, 0.5) AS fast_progressor, quantile_cont(inactivity_risk, 0.5) AS inactivity_risk, quantile_cont(activity_decay, 0.5) AS activity_decay, quantile_cont(expected_next_login, 0.5) AS expected_next_login, quantile_cont(overdue_for_login, 0.5) AS overdue_for_login, quantile_cont(engagement_spending_ratio, 0.5) AS engagement_spending_ratio, quantile_cont(activity_consistency, 0.5) AS activity_consistency, quantile_cont(progression_balance, 0.5) AS progression_balance, quantile_cont(risk_inactive, 0.5) AS risk_inactive, quantile_cont(risk_low_engagement, 0.5) AS risk_low_engagement, quantile_cont(risk_declining, 0.5) AS risk_declining, quantile_cont(risk_no_friends, 0.5) AS risk_no_friends, quantile_cont(risk_no_spending, 0.5) AS risk_no_spending, quantile_cont(risk_short_sessions, 0.5) AS risk_short_sessions, quantile_cont(total_risk_flags, 0.5) AS total_risk_flags, quantile_cont(high_risk, 0.5) AS high_risk, quantile_cont(segment_encoded, 0.5) AS segment_encoded, quantile_cont(above_segment_avg, 0.5) AS above_segment_avg, quantile_cont(spending_vs_segment, 0.5) AS spending_vs_segment FROM m)
SELECT m.player_id, coalesce(m.days_since_registration, med.days_since_registration) AS days_since_registration, coalesce(m.total_playtime_hours, med.total_playtime_hours) AS total_playtime_hours, coalesce(m.session_frequency_per_week, med.session_frequency_per_week) AS session_frequency_per_week, coalesce(m.avg_session_duration_min, med.avg_session_duration_min) AS avg_session_duration_min, coalesce(m.total_spending_usd, med.total_spending_usd) AS total_spending_usd, coalesce(m.days_since_last_login, med.days_since_last_login) AS days_since_last_login, coalesce(m.achievement_count, med.achievement_count) AS achievement_count, coalesce(m.friend_count, med.friend_count) AS friend_count, coalesce(m.chat_messages_sent, med.chat_messages_sent) AS chat_messages_sent, coalesce(m.in_game_purchases_count, med.in_game_purchases_count) AS in_game_purchases_count, coalesce(m.level_reached, med.level_reached) AS level_reached, coalesce(m.engagement_score, med.engagement_score) AS engagement_score, coalesce(m.play_intensity, med.play_intensity) AS play_intensity, coalesce(m.session_consistency, med.session_consistency) AS session_consistency, coalesce(m.achievement_velocity, med.achievement_velocity) AS achievement_velocity, coalesce(m.recency_score, med.recency_score) AS recency_score, coalesce(m.spending_per_hour, med.spending_per_hour) AS spending_per_hour, coalesce(m.spending_per_session, med.spending_per_session) AS spending_per_session, coalesce(m.purchase_frequency, med.purchase_frequency) AS purchase_frequency, coalesce(m.avg_transaction_value, med.avg_transaction_value) AS avg_transaction_value, coalesce(m.is_spender, med.is_spender) AS is_spender, coalesce(m.social_score, med.social_score) AS social_score, coalesce(m.chat_per_friend, med.chat_per_friend) AS chat_per_friend, coalesce(m.social_ratio, med.social_ratio) AS social_ratio, coalesce(m.is_social, med.is_social) AS is_social, coalesce(m.leveling_speed, med.leveling_speed) AS leveling_speed, coalesce(m.achievement_completion_rate, med.achievement_completion_rate) AS achievement_completion_rate, coalesce(m.progression_score, med.progression_score) AS progression_score, coalesce(m.fast_progressor, med.fast_progressor) AS fast_progressor, coalesce(m.inactivity_risk, med.inactivity_risk) AS inactivity_risk, coalesce(m.activity_decay, med.activity_decay) AS activity_decay, coalesce(m.expected_next_login, med.expected_next_login) AS expected_next_login, coalesce(m.overdue_for_login, med.overdue_for_login) AS overdue_for_login, coalesce(m.engagement_spending_ratio, med.engagement_spending_ratio) AS engagement_spending_ratio, coalesce(m.activity_consistency, med.activity_consistency) AS activity_consistency, coalesce(m.progression_balance, med.progression_balance) AS progression_balance, coalesce(m.risk_inactive, med.risk_inactive) AS risk_inactive, coalesce(m.risk_low_engagement, med.risk_low_engagement) AS risk_low_engagement, coalesce(m.risk_declining, med.risk_declining) AS risk_declining, coalesce(m.risk_no_friends, med.risk_no_friends) AS risk_no_friends, coalesce(m.risk_no_spending, med.risk_no_spending) AS risk_no_spending, coalesce(m.risk_short_sessions, med.risk_short_sessions) AS risk_short_sessions, coalesce(m.total_risk_flags, med.total_risk_flags) AS total_risk_flags, coalesce(m.high_risk, med.high_risk) AS high_risk, coalesce(m.segment_encoded, med.segment_encoded) AS segment_encoded, coalesce(m.above_segment_avg, med.above_segment_avg) AS above_segment_avg, coalesce(m.spending_vs_segment, med.spending_vs_segment) AS spending_vs_segment, m.label FROM m, med
