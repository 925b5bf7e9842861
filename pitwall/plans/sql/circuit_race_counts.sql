SELECT c.circuit_id, c.name, count(r.race_id) AS races
FROM p_circuits c LEFT JOIN p_races r ON r.circuit_id = c.circuit_id
GROUP BY c.circuit_id, c.name
