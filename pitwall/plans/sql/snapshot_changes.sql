, snaps AS (
  SELECT 'circuits' AS dataset, CAST(circuitId AS BIGINT) AS id, file_date,
         to_json(struct_pack(circuitRef, name, location, country, lat, lng, alt, url)) AS v
  FROM circuits
  UNION ALL SELECT 'races', raceId, file_date,
         to_json(struct_pack(year, round, circuitId, name, date, time, url)) FROM races
  UNION ALL SELECT 'constructors', constructorId, file_date,
         to_json(struct_pack(constructorRef, name, nationality, url)) FROM constructors
  UNION ALL SELECT 'drivers', driverId, file_date,
         to_json(struct_pack(driverRef, number, code, name, dob, nationality, url)) FROM drivers),
dates AS (
  SELECT dataset, file_date, lag(file_date) OVER (PARTITION BY dataset ORDER BY file_date) AS prev
  FROM (SELECT DISTINCT dataset, file_date FROM snaps)),
cur AS (SELECT s.*, d.prev FROM snaps s JOIN dates d USING (dataset, file_date))
SELECT d.dataset, d.file_date,
  (SELECT count(*) FROM cur c WHERE c.dataset = d.dataset AND c.file_date = d.file_date
     AND NOT EXISTS (SELECT 1 FROM snaps p WHERE p.dataset = c.dataset AND p.file_date = c.prev
                     AND p.id = c.id)) AS added,
  (SELECT count(*) FROM cur c JOIN snaps p ON p.dataset = c.dataset AND p.file_date = c.prev
     AND p.id = c.id
   WHERE c.dataset = d.dataset AND c.file_date = d.file_date AND c.v IS DISTINCT FROM p.v)
     AS changed,
  (SELECT count(*) FROM snaps p WHERE p.dataset = d.dataset AND p.file_date = d.prev
     AND NOT EXISTS (SELECT 1 FROM snaps c WHERE c.dataset = p.dataset
                     AND c.file_date = d.file_date AND c.id = p.id)) AS dropped
FROM dates d
