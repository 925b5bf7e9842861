SELECT * FROM p_driver_standings
