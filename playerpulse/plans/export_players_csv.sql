-- Reference SQL (DuckDB) of the export_players_csv job.
SELECT * FROM players
