(WITH silver AS ${silver_shots} SELECT 1 AS visit, * FROM ${preselected_pages})
UNION ALL
(WITH silver AS ${replace_runs} SELECT 2, * FROM ${preselected_pages})
