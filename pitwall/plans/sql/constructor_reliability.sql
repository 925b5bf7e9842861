SELECT ra.race_year, r.constructor_id, k.name AS team, count(*) AS entries,
       count(*) FILTER (WHERE r.position IS NULL) AS not_classified,
       count(*) FILTER (WHERE r.position IS NULL) / count(*) AS not_classified_share
FROM p_results r JOIN p_races ra ON ra.race_id = r.race_id
LEFT JOIN p_constructors k ON k.constructors_id = r.constructor_id
GROUP BY ra.race_year, r.constructor_id, k.name
