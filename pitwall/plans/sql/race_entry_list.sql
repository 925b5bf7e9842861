, entry AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY race_id, driver_id ORDER BY result_id) AS rn
                 FROM p_results) WHERE rn = 1),
calendar AS (SELECT race_id, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS day FROM p_races)
SELECT e.race_id, e.driver_id, e.number AS car_number, upper(d.name.forename) AS forename,
       upper(d.name.surname) AS surname, k.name AS team, strftime(d.dob, '%d-%m-%Y') AS born,
       strftime(c.day - 2, '%d-%m-%Y') AS weekend_start, strftime(c.day, '%d-%m-%Y') AS race_day
FROM entry e JOIN calendar c ON c.race_id = e.race_id
JOIN drivers d ON d.driverId = e.driver_id AND d.file_date = (SELECT max(file_date) FROM drivers)
JOIN p_constructors k ON k.constructors_id = e.constructor_id
