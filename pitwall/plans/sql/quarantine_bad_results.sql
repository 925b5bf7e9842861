SELECT resultId, raceId, driverId, file_date,
       concat_ws(',', CASE WHEN raceId IS NULL THEN 'null race id' END,
                 CASE WHEN driverId IS NULL THEN 'null driver id' END) AS reason
FROM results WHERE raceId IS NULL OR driverId IS NULL
