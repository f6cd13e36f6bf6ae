-- The categories in which providers without an MD or DO degree are scored at level 4.
SELECT unnest([99, 102, 148, 166, 266, 304, 461, 485]) AS category_key
