"""End-to-end jobs. Each takes a session and the folder holding the tables
(``players.parquet``, ``score_requests.parquet``, ...) and returns a DataFrame."""
