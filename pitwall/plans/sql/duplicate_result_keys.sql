SELECT race_id, driver_id, count(*) AS copies, list_sort(list(DISTINCT result_id)) AS result_ids
FROM p_results GROUP BY race_id, driver_id HAVING count(*) > 1
