SELECT race_id, count(*) AS result_rows FROM p_results GROUP BY race_id ORDER BY race_id DESC
