SELECT * FROM p_constructor_standings
