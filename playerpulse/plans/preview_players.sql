-- Reference SQL (DuckDB) of the preview_players job.
SELECT count(*) AS row_count, CAST(17 AS INTEGER) AS column_count,
  (SELECT coalesce(list(player_id ORDER BY player_id), []) FROM (SELECT player_id FROM players ORDER BY player_id LIMIT 5)) AS first_player_ids
FROM players
