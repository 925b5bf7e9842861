, team AS (
  SELECT race_id, driver_id, arg_min(constructor_id, result_id) AS constructor_id
  FROM p_results GROUP BY race_id, driver_id),
stops AS (
  SELECT p.race_id, t.constructor_id,
    CASE
      WHEN regexp_matches(duration, '^(\d+)\.(\d{3})$')
        THEN CAST(regexp_extract(duration, '^(\d+)\.(\d{3})$', 1) AS BIGINT) * 1000
             + CAST(regexp_extract(duration, '^(\d+)\.(\d{3})$', 2) AS BIGINT)
      WHEN regexp_matches(duration, '^(\d+):(\d{2})\.(\d{3})$')
        THEN CAST(regexp_extract(duration, '^(\d+):(\d{2})\.(\d{3})$', 1) AS BIGINT) * 60000
             + CAST(regexp_extract(duration, '^(\d+):(\d{2})\.(\d{3})$', 2) AS BIGINT) * 1000
             + CAST(regexp_extract(duration, '^(\d+):(\d{2})\.(\d{3})$', 3) AS BIGINT)
    END AS duration_ms
  FROM p_pit_stops p JOIN team t ON p.race_id = t.race_id AND p.driver_id = t.driver_id)
SELECT race_id, constructor_id, count(*) AS stops, CAST(sum(duration_ms) AS BIGINT) AS total_ms,
       avg(duration_ms) AS mean_ms, max(duration_ms) AS longest_ms
FROM stops GROUP BY race_id, constructor_id
