, deliveries AS (
  SELECT DISTINCT file_date FROM (
    SELECT file_date FROM circuits UNION ALL SELECT file_date FROM races
    UNION ALL SELECT file_date FROM constructors UNION ALL SELECT file_date FROM drivers
    UNION ALL SELECT file_date FROM results UNION ALL SELECT file_date FROM pit_stops
    UNION ALL SELECT file_date FROM lap_times UNION ALL SELECT file_date FROM qualifying)),
race_dates AS (
  SELECT raceId, any_value(date) AS race_date FROM races
  WHERE file_date = (SELECT max(file_date) FROM races) GROUP BY raceId),
cover AS (
  SELECT r.raceId, min(d.file_date) AS first_cover
  FROM race_dates r JOIN deliveries d ON d.file_date >= r.race_date GROUP BY r.raceId),
facts AS (
  SELECT 'results' AS dataset, raceId, file_date FROM results
  UNION ALL SELECT 'qualifying', raceId, file_date FROM qualifying
  UNION ALL SELECT 'pit_stops', raceId, file_date FROM pit_stops
  UNION ALL SELECT 'lap_times', raceId, file_date FROM lap_times)
SELECT f.dataset, f.file_date, count(*) AS rows,
       count(*) FILTER (WHERE c.first_cover IS NOT NULL AND c.first_cover < f.file_date)
         AS late_rows
FROM facts f LEFT JOIN cover c ON c.raceId = f.raceId
GROUP BY f.dataset, f.file_date
