-- Reference SQL (DuckDB) of the segment_distribution job.
WITH g AS (SELECT segment, count(*) AS players FROM players WHERE segment IS NOT NULL GROUP BY segment)
SELECT segment, players, players / sum(players) OVER () AS share,
  CAST(row_number() OVER (ORDER BY players DESC, segment ASC) AS INTEGER) AS rank FROM g
