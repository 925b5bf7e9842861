, parsed AS (
  SELECT qualifying_id, race_id, driver_id,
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
  FROM p_qualifying)
SELECT qualifying_id, race_id, driver_id, best_ms,
       CAST(best_ms - min(best_ms) OVER (PARTITION BY race_id) AS INTEGER) AS gap_ms
FROM parsed
