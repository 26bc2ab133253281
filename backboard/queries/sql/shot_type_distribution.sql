SELECT shot_type, shot_made, count(*) AS shot_count,
       row_number() OVER (ORDER BY shot_type NULLS FIRST, shot_made NULLS FIRST) AS sort_position
FROM ${silver_shots}
GROUP BY shot_type, shot_made
