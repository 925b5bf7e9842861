SELECT constructors_id, name FROM p_constructors k
WHERE EXISTS (SELECT 1 FROM p_results r WHERE r.constructor_id = k.constructors_id)
