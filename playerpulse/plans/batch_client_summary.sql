-- Reference SQL (DuckDB) of the batch_client_summary job.
WITH b AS (
  SELECT client, coalesce(len(players), 0) AS size,
    CASE WHEN players IS NULL THEN 'missing_list' WHEN len(players) > 1000 THEN 'too_many_records'
         WHEN len(list_filter(players, lambda r: r IS NULL OR len(list_filter([
           CASE WHEN r.segment IS NOT NULL AND r.segment IN ('Casual', 'Regular', 'Hardcore', 'Whale') THEN NULL ELSE 'segment' END,
           CASE WHEN coalesce(r.total_playtime_hours IS NOT NULL AND NOT isnan(r.total_playtime_hours) AND r.total_playtime_hours >= 0, false) THEN NULL ELSE 'x' END,
           CASE WHEN coalesce(r.session_frequency_per_week IS NOT NULL AND NOT isnan(r.session_frequency_per_week) AND r.session_frequency_per_week >= 0 AND r.session_frequency_per_week <= 50, false) THEN NULL ELSE 'x' END,
           CASE WHEN coalesce(r.avg_session_duration_min IS NOT NULL AND NOT isnan(r.avg_session_duration_min) AND r.avg_session_duration_min >= 0, false) THEN NULL ELSE 'x' END,
           CASE WHEN coalesce(r.total_spending_usd IS NOT NULL AND NOT isnan(r.total_spending_usd) AND r.total_spending_usd >= 0, false) THEN NULL ELSE 'x' END,
           CASE WHEN coalesce(r.in_game_purchases_count >= 0, false) THEN NULL ELSE 'x' END,
           CASE WHEN coalesce(r.days_since_registration >= 1, false) THEN NULL ELSE 'x' END,
           CASE WHEN coalesce(r.days_since_last_login >= 0, false) THEN NULL ELSE 'x' END,
           CASE WHEN coalesce(r.achievement_count >= 0 AND r.achievement_count <= 150, false) THEN NULL ELSE 'x' END,
           CASE WHEN coalesce(r.level_reached >= 1 AND r.level_reached <= 100, false) THEN NULL ELSE 'x' END,
           CASE WHEN coalesce(r.friend_count >= 0, false) THEN NULL ELSE 'x' END,
           CASE WHEN coalesce(r.chat_messages_sent >= 0, false) THEN NULL ELSE 'x' END
         ], lambda x: x IS NOT NULL)) > 0)) > 0 THEN 'invalid_records'
         ELSE NULL END AS reason
  FROM batch_requests
)
SELECT client, count(*) AS batches, count(*) FILTER (WHERE reason IS NULL) AS accepted,
  (count(*) FILTER (WHERE reason IS NULL)) / count(*) AS accepted_share,
  sum(size) AS records_submitted, sum(CASE WHEN reason IS NULL THEN size ELSE 0 END) AS records_scored,
  count(*) FILTER (WHERE reason = 'missing_list') AS missing_list,
  count(*) FILTER (WHERE reason = 'too_many_records') AS too_many_records,
  count(*) FILTER (WHERE reason = 'invalid_records') AS invalid_records
FROM b GROUP BY client
