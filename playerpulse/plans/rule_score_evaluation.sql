-- Reference SQL (DuckDB) of the rule_score_evaluation job.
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
rs AS (SELECT *, CASE WHEN ((CASE segment WHEN 'Casual' THEN 0.35::DOUBLE WHEN 'Regular' THEN 0.20::DOUBLE WHEN 'Hardcore' THEN 0.10::DOUBLE WHEN 'Whale' THEN 0.08::DOUBLE ELSE NULL END) IS NULL OR segment IS NULL OR freq IS NULL OR dur IS NULL OR hours IS NULL OR ach IS NULL OR friends IS NULL OR idle IS NULL OR age IS NULL OR spend IS NULL) THEN NULL ELSE floor(greatest(0.0::DOUBLE, least(0.95::DOUBLE, (CASE segment WHEN 'Casual' THEN 0.35::DOUBLE WHEN 'Regular' THEN 0.20::DOUBLE WHEN 'Hardcore' THEN 0.10::DOUBLE WHEN 'Whale' THEN 0.08::DOUBLE ELSE NULL END) + least(idle / 14 * 0.5::DOUBLE, 0.5::DOUBLE) + (CASE WHEN age < 30 THEN 0.15::DOUBLE ELSE 0.0::DOUBLE END) - (least(1.0::DOUBLE, freq / 14 * 0.3::DOUBLE + dur / 120 * 0.2::DOUBLE + hours / 200 * 0.2::DOUBLE + (ach / 150) * 0.15::DOUBLE + least(friends / 20, 1.0::DOUBLE) * 0.15::DOUBLE)) * 0.3::DOUBLE - least(spend / 500 * 0.2::DOUBLE, 0.2::DOUBLE))) * 10000 + 0.5::DOUBLE) / 10000 END AS rule_score FROM c),
s AS (SELECT '7day' AS horizon, churned_7day AS label, rule_score AS score FROM rs UNION ALL SELECT '30day', churned_30day, rule_score FROM rs),
u AS (SELECT * FROM s WHERE label IS NOT NULL AND score IS NOT NULL),
h(horizon) AS (VALUES ('7day'), ('30day')),
cnt AS (SELECT h.horizon,
    count(u.label) FILTER (WHERE u.label = 0 AND NOT u.score > 0.5::DOUBLE) AS tn,
    count(u.label) FILTER (WHERE u.label = 0 AND u.score > 0.5::DOUBLE) AS fp,
    count(u.label) FILTER (WHERE u.label = 1 AND NOT u.score > 0.5::DOUBLE) AS fn,
    count(u.label) FILTER (WHERE u.label = 1 AND u.score > 0.5::DOUBLE) AS tp
  FROM h LEFT JOIN u ON u.horizon = h.horizon GROUP BY h.horizon),
per AS (SELECT horizon, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM u GROUP BY horizon, score),
cum AS (SELECT *, sum(pos) OVER (PARTITION BY horizon ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pos,
          sum(neg) OVER (PARTITION BY horizon ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_neg,
          sum(pos) OVER (PARTITION BY horizon) AS P, sum(neg) OVER (PARTITION BY horizon) AS N FROM per),
auc AS (SELECT horizon, max(P) AS positives, max(N) AS negatives,
   CASE WHEN max(P) * max(N) > 0 THEN sum(neg * (cum_pos - pos / 2.0::DOUBLE)) / (max(P) * max(N)) END AS roc_auc FROM cum GROUP BY horizon)
SELECT cnt.horizon, tn, fp, fn, tp, CASE WHEN (tp + fp) = 0 THEN 0.0::DOUBLE ELSE (tp) / (tp + fp) END AS precision, CASE WHEN (tp + fn) = 0 THEN 0.0::DOUBLE ELSE (tp) / (tp + fn) END AS recall, CASE WHEN (2 * tp + fp + fn) = 0 THEN 0.0::DOUBLE ELSE (2 * tp) / (2 * tp + fp + fn) END AS f1_score, auc.roc_auc FROM cnt LEFT JOIN auc USING (horizon)
