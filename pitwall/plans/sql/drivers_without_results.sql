SELECT driver_id, name FROM p_drivers d
WHERE NOT EXISTS (SELECT 1 FROM p_results r WHERE r.driver_id = d.driver_id)
