SELECT race_id, max(driver_id) FILTER (WHERE position = 1) AS winner_driver_id,
       max(driver_id) FILTER (WHERE position = 2) AS second_driver_id,
       CAST(max(milliseconds) FILTER (WHERE position = 2)
            - max(milliseconds) FILTER (WHERE position = 1) AS BIGINT) AS margin_ms
FROM p_results GROUP BY race_id
HAVING count(*) FILTER (WHERE position = 1) = 1 AND count(*) FILTER (WHERE position = 2) = 1
   AND max(milliseconds) FILTER (WHERE position = 1) IS NOT NULL
   AND max(milliseconds) FILTER (WHERE position = 2) IS NOT NULL
