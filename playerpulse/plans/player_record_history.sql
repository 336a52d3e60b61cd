-- Reference SQL (DuckDB) of the player_record_history job.
WITH sent AS (
  SELECT received_at AS moment, 0 AS batch, request_id AS id, 0 AS place, {'player_id': player_id, 'segment': segment,
    'hours': total_playtime_hours, 'freq': session_frequency_per_week, 'dur': avg_session_duration_min, 'spend': total_spending_usd,
    'buys': in_game_purchases_count, 'age': days_since_registration, 'idle': days_since_last_login, 'ach': achievement_count,
    'lvl': level_reached, 'friends': friend_count, 'chats': chat_messages_sent} AS r
  FROM score_requests),
listed AS (
  SELECT submitted_at AS moment, batch_id AS id, unnest(players) AS p, generate_subscripts(players, 1) AS place FROM batch_requests),
every AS (
  SELECT * FROM sent
  UNION ALL
  SELECT moment, 1, id, place, {'player_id': p.player_id, 'segment': p.segment,
    'hours': p.total_playtime_hours, 'freq': p.session_frequency_per_week, 'dur': p.avg_session_duration_min, 'spend': p.total_spending_usd,
    'buys': p.in_game_purchases_count, 'age': p.days_since_registration, 'idle': p.days_since_last_login, 'ach': p.achievement_count,
    'lvl': p.level_reached, 'friends': p.friend_count, 'chats': p.chat_messages_sent}
  FROM listed),
valid AS (
  SELECT * FROM every
  WHERE r.player_id IS NOT NULL AND r.segment IN ('Casual', 'Regular', 'Hardcore', 'Whale')
    AND r.hours >= 0 AND NOT isnan(r.hours) AND r.freq BETWEEN 0 AND 50 AND r.dur >= 0 AND NOT isnan(r.dur)
    AND r.spend >= 0 AND NOT isnan(r.spend) AND r.buys >= 0 AND r.age >= 1 AND r.idle >= 0 AND r.ach BETWEEN 0 AND 150
    AND r.lvl BETWEEN 1 AND 100 AND r.friends >= 0 AND r.chats >= 0),
counted AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY r.player_id, moment ORDER BY batch DESC, id DESC, place DESC) = 1),
compared AS (
  SELECT *, lag(r) OVER (PARTITION BY r.player_id ORDER BY moment) AS previous FROM counted),
starts AS (SELECT * FROM compared WHERE previous IS NULL OR r IS DISTINCT FROM previous)
SELECT r.player_id AS player_id, moment AS valid_from, lead(moment) OVER (PARTITION BY r.player_id ORDER BY moment) AS valid_to,
  CASE batch WHEN 1 THEN 'batch_requests' ELSE 'score_requests' END AS source, r.segment AS segment,
  r.hours AS total_playtime_hours, r.freq AS session_frequency_per_week, r.dur AS avg_session_duration_min,
  r.spend AS total_spending_usd, r.buys AS in_game_purchases_count, r.age AS days_since_registration,
  r.idle AS days_since_last_login, r.ach AS achievement_count, r.lvl AS level_reached, r.friends AS friend_count,
  r.chats AS chat_messages_sent
FROM starts
