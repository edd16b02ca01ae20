-- Sub-category names used under more than one top-level category.
SELECT minor_category, CAST(COUNT(DISTINCT major_category) AS INTEGER) AS n_majors,
       list_sort(list(DISTINCT major_category)) AS majors, COUNT(*) AS rows
FROM incident_counts
WHERE minor_category IS NOT NULL
GROUP BY minor_category
HAVING COUNT(DISTINCT major_category) > 1
