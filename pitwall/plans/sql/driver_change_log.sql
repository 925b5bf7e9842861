, d_snap AS (
  SELECT driverId AS driver_id, driverRef AS driver_ref, number, code,
         name.forename || ' ' || name.surname AS name, dob, nationality, file_date
  FROM drivers),
d_dates AS (
  SELECT file_date, lag(file_date) OVER (ORDER BY file_date) AS prev
  FROM (SELECT DISTINCT file_date FROM drivers)),
d_changes AS (
  SELECT c.driver_id, c.driver_ref, c.number, c.code, c.name, c.dob, c.nationality, d.file_date,
         CASE WHEN p.driver_id IS NULL THEN 'insert' ELSE 'update' END AS _change
  FROM d_dates d JOIN d_snap c ON c.file_date = d.file_date
  LEFT JOIN d_snap p ON p.file_date = d.prev AND p.driver_id = c.driver_id
  WHERE p.driver_id IS NULL
     OR struct_pack(c.driver_ref, c.number, c.code, c.name, c.dob, c.nationality)
        IS DISTINCT FROM struct_pack(p.driver_ref, p.number, p.code, p.name, p.dob, p.nationality)
  UNION ALL
  SELECT p.driver_id, p.driver_ref, p.number, p.code, p.name, p.dob, p.nationality, d.file_date,
         'delete'
  FROM d_dates d JOIN d_snap p ON p.file_date = d.prev
  WHERE NOT EXISTS (SELECT 1 FROM d_snap c WHERE c.file_date = d.file_date
                    AND c.driver_id = p.driver_id)),
d_versions AS (
  SELECT file_date, CAST(row_number() OVER (ORDER BY file_date) - 1 AS INTEGER) AS _version
  FROM (SELECT DISTINCT file_date FROM d_changes)),
d_log AS (
  SELECT c.driver_id, c.driver_ref, c.number, c.code, c.name, c.dob, c.nationality, v._version,
         CAST(c.file_date AS TIMESTAMP) AS _committed_at, 'WRITE' AS _operation, c._change
  FROM d_changes c JOIN d_versions v ON v.file_date = c.file_date)
SELECT * FROM d_log
