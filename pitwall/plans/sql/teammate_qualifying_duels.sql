, parsed AS (
  SELECT q.race_id, ra.race_year, q.constructor_id, q.driver_id,
    least(
      CASE WHEN regexp_matches(q1, '^(\d+):(\d{2})\.(\d{3})$') THEN
        CAST(regexp_extract(q1, '^(\d+):(\d{2})\.(\d{3})$', 1) AS INTEGER) * 60000
        + CAST(regexp_extract(q1, '^(\d+):(\d{2})\.(\d{3})$', 2) AS INTEGER) * 1000
        + CAST(regexp_extract(q1, '^(\d+):(\d{2})\.(\d{3})$', 3) AS INTEGER) END,
      CASE WHEN regexp_matches(q2, '^(\d+):(\d{2})\.(\d{3})$') THEN
        CAST(regexp_extract(q2, '^(\d+):(\d{2})\.(\d{3})$', 1) AS INTEGER) * 60000
        + CAST(regexp_extract(q2, '^(\d+):(\d{2})\.(\d{3})$', 2) AS INTEGER) * 1000
        + CAST(regexp_extract(q2, '^(\d+):(\d{2})\.(\d{3})$', 3) AS INTEGER) END,
      CASE WHEN regexp_matches(q3, '^(\d+):(\d{2})\.(\d{3})$') THEN
        CAST(regexp_extract(q3, '^(\d+):(\d{2})\.(\d{3})$', 1) AS INTEGER) * 60000
        + CAST(regexp_extract(q3, '^(\d+):(\d{2})\.(\d{3})$', 2) AS INTEGER) * 1000
        + CAST(regexp_extract(q3, '^(\d+):(\d{2})\.(\d{3})$', 3) AS INTEGER) END
    ) AS best_ms
  FROM p_qualifying q JOIN p_races ra ON ra.race_id = q.race_id),
ok AS (SELECT * FROM parsed WHERE best_ms IS NOT NULL)
SELECT a.race_year, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b,
       count(*) FILTER (WHERE a.best_ms < b.best_ms) AS a_faster,
       count(*) FILTER (WHERE a.best_ms > b.best_ms) AS b_faster,
       count(*) FILTER (WHERE a.best_ms = b.best_ms) AS level
FROM ok a JOIN ok b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id
 AND a.driver_id < b.driver_id
GROUP BY a.race_year, a.constructor_id, a.driver_id, b.driver_id
