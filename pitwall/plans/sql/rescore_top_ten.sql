SELECT result_id, race_id, driver_id, position,
       CASE WHEN position <= 10 THEN CAST(11 - position AS FLOAT) ELSE points END AS points
FROM p_results
