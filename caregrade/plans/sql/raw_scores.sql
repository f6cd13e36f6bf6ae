-- Every category row, with the office visits replaced by rebuilt ones.
-- uses: category_scores, office_visit_rows
FROM category_scores WHERE category_name <> 'OFFICE VISIT'
UNION BY NAME
FROM office_visit_rows
