WITH lines AS (
    SELECT player_id, shot_zone, count(*) AS attempts, count(*) FILTER (shot_made = 1) AS made
    FROM ${current_shots}
    GROUP BY ALL
)
SELECT *, made / attempts AS fg_rate,
       attempts / sum(attempts) OVER (PARTITION BY player_id) AS zone_share,
       sum(made) OVER (PARTITION BY shot_zone) / sum(attempts) OVER (PARTITION BY shot_zone) AS league_fg_rate,
       if(attempts >= 10,
          rank() OVER (PARTITION BY shot_zone, attempts >= 10, player_id IS NULL ORDER BY made / attempts DESC),
          NULL) AS zone_rank
FROM lines
QUALIFY player_id IS NOT NULL
