-- Reference SQL (DuckDB) of the measure_histograms job.
WITH w AS (SELECT CASE WHEN isnan(CAST(total_playtime_hours AS DOUBLE)) THEN NULL ELSE CAST(total_playtime_hours AS DOUBLE) END AS total_playtime_hours, CASE WHEN isnan(CAST(session_frequency_per_week AS DOUBLE)) THEN NULL ELSE CAST(session_frequency_per_week AS DOUBLE) END AS session_frequency_per_week, CASE WHEN isnan(CAST(total_spending_usd AS DOUBLE)) THEN NULL ELSE CAST(total_spending_usd AS DOUBLE) END AS total_spending_usd, CASE WHEN isnan(CAST(days_since_last_login AS DOUBLE)) THEN NULL ELSE CAST(days_since_last_login AS DOUBLE) END AS days_since_last_login, CASE WHEN isnan(CAST(achievement_count AS DOUBLE)) THEN NULL ELSE CAST(achievement_count AS DOUBLE) END AS achievement_count, CASE WHEN isnan(CAST(friend_count AS DOUBLE)) THEN NULL ELSE CAST(friend_count AS DOUBLE) END AS friend_count FROM players),
l AS (UNPIVOT w ON total_playtime_hours, session_frequency_per_week, total_spending_usd, days_since_last_login, achievement_count, friend_count INTO NAME column_name VALUE v),
r0 AS (SELECT column_name, min(v) AS lo0, max(v) AS hi0 FROM l GROUP BY column_name),
r AS (SELECT column_name, CASE WHEN lo0 = hi0 THEN lo0 - 0.5::DOUBLE ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5::DOUBLE ELSE hi0 END AS hi FROM r0),
rs AS (SELECT *, (hi - lo) / 50 AS step FROM r),
grid AS (SELECT rs.*, b.bin FROM rs, range(0, 50) b(bin)),
edges AS (SELECT column_name, bin, lo + bin * step AS lower, CASE WHEN bin = 49 THEN hi ELSE lo + (bin + 1) * step END AS upper FROM grid),
counts AS (SELECT e.column_name, e.bin, count(l.v) AS line_count FROM edges e LEFT JOIN l ON l.column_name = e.column_name
   AND l.v >= e.lower AND (l.v < e.upper OR (e.bin = 49 AND l.v <= e.upper)) GROUP BY e.column_name, e.bin)
SELECT e.column_name, CAST(e.bin AS INTEGER) AS bin, e.lower, e.upper, c.line_count
FROM edges e JOIN counts c USING (column_name, bin)
