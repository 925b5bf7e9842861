SELECT driver_id, name, string_split(name, ' ')[1] AS first_part,
       string_split(name, ' ')[2] AS second_part
FROM p_drivers
