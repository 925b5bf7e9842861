SELECT ra.race_year, r.driver_id, count(*) AS classified_starts,
       avg(r.grid - r.position) AS mean_gain, max(r.grid - r.position) AS best_gain
FROM p_results r JOIN p_races ra ON ra.race_id = r.race_id
WHERE r.position IS NOT NULL AND r.grid > 0 AND r.driver_id IS NOT NULL
GROUP BY ra.race_year, r.driver_id
