SELECT result_id, race_id, driver_id, position, points FROM p_results
WHERE NOT coalesce(position > 10, false) AND NOT coalesce(points = 0, false)
