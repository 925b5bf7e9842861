, per_race AS (
  SELECT ra.race_year, ra.round, r.race_id, r.driver_id,
         CAST(sum(r.points) AS DOUBLE) AS race_points
  FROM p_results r JOIN p_races ra ON ra.race_id = r.race_id
  WHERE r.driver_id IS NOT NULL GROUP BY ALL),
season_races AS (
  SELECT race_year, race_id,
         row_number() OVER (PARTITION BY race_year ORDER BY round NULLS FIRST, race_id) AS idx
  FROM (SELECT DISTINCT race_year, round, race_id FROM per_race)),
prog AS (
  SELECT p.race_year, p.race_id, p.driver_id, s.idx,
         sum(p.race_points) OVER (PARTITION BY p.race_year, p.driver_id ORDER BY s.idx
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM per_race p JOIN season_races s ON s.race_id = p.race_id
   AND s.race_year IS NOT DISTINCT FROM p.race_year),
standing AS (
  SELECT s.race_year, s.race_id, p.driver_id, arg_max(p.cum, p.idx) AS cumulative_points
  FROM season_races s JOIN prog p
    ON p.race_year IS NOT DISTINCT FROM s.race_year AND p.idx <= s.idx
  GROUP BY s.race_year, s.race_id, p.driver_id)
SELECT race_year, race_id, driver_id, cumulative_points FROM standing
QUALIFY cumulative_points = max(cumulative_points) OVER (PARTITION BY race_year, race_id)
