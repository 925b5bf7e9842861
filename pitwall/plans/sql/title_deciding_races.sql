, per_race AS (
  SELECT ra.race_year, r.race_id, r.driver_id, CAST(sum(r.points) AS DOUBLE) AS points,
         count(*) FILTER (r.position = 1) AS wins
  FROM p_results r JOIN p_races ra ON ra.race_id = r.race_id
  WHERE r.driver_id IS NOT NULL GROUP BY ALL),
calendar AS (
  SELECT race_year, race_id, round,
         row_number() OVER (PARTITION BY race_year ORDER BY round NULLS FIRST, race_id) AS idx,
         count(*) OVER (PARTITION BY race_year) AS races
  FROM (SELECT DISTINCT race_year, round, race_id FROM p_races)),
drivers AS (SELECT DISTINCT race_year, driver_id FROM per_race),
standing AS (
  SELECT c.race_year, c.race_id, c.round, c.idx, c.races - c.idx AS races_left, d.driver_id,
         coalesce(sum(p.points), 0) AS points, coalesce(sum(p.wins), 0) AS wins
  FROM calendar c JOIN drivers d ON d.race_year IS NOT DISTINCT FROM c.race_year
  LEFT JOIN (SELECT p.*, k.idx FROM per_race p JOIN calendar k
             ON k.race_id = p.race_id AND k.race_year IS NOT DISTINCT FROM p.race_year) p
    ON p.race_year IS NOT DISTINCT FROM c.race_year AND p.driver_id = d.driver_id AND p.idx <= c.idx
  WHERE c.race_id IN (SELECT race_id FROM per_race) GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER w AS place, lead(points) OVER w AS rival_points, lead(wins) OVER w AS rival_wins
  FROM standing WINDOW w AS (PARTITION BY race_year, race_id ORDER BY points DESC, wins DESC, driver_id)),
decided AS (
  SELECT *, points - rival_points AS lead_points FROM ranked
  WHERE place = 1 AND (rival_points IS NULL OR points - rival_points > 25 * races_left
    OR races_left = 0 AND points = rival_points AND wins > rival_wins)
  QUALIFY row_number() OVER (PARTITION BY race_year ORDER BY idx) = 1)
SELECT s.race_year, d.race_id, d.round, d.driver_id, d.lead_points, CAST(d.races_left AS INTEGER) AS races_left
FROM (SELECT DISTINCT race_year FROM per_race) s
LEFT JOIN decided d ON d.race_year IS NOT DISTINCT FROM s.race_year
