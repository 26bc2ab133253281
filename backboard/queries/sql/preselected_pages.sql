-- The three pages as they open on the enclosing query's table "silver".
WITH pairs AS (
    SELECT game_id, run_id, CAST(sum(points_scored) AS BIGINT) AS points
    FROM silver WHERE run_id IS NOT NULL GROUP BY game_id, run_id
), chosen AS (
    FROM silver SEMI JOIN (FROM pairs ORDER BY game_id DESC, run_id DESC LIMIT 1) USING (game_id, run_id)
)
SELECT 'game' AS page, CAST(row_number() OVER (ORDER BY points DESC, game_id) AS INTEGER) AS position, game_id, run_id,
       NULL AS player_id, NULL AS event_id, points, (SELECT count(DISTINCT run_id) FROM pairs) AS run_choices
FROM pairs WHERE run_id = (SELECT max(run_id) FROM pairs) QUALIFY position <= 100
UNION ALL
SELECT 'player', CAST(row_number() OVER (ORDER BY sum(points_scored) DESC, player_id) AS INTEGER) AS position,
       game_id, run_id, player_id, NULL, CAST(sum(points_scored) AS BIGINT), (SELECT count(*) FROM pairs)
FROM chosen GROUP BY game_id, run_id, player_id QUALIFY position <= 15
UNION ALL
SELECT 'chart', CAST(row_number() OVER (ORDER BY event_id) AS INTEGER) AS position,
       game_id, run_id, player_id, event_id, points_scored, (SELECT count(*) FROM pairs)
FROM chosen WHERE player_id = (SELECT min(player_id) FROM chosen) QUALIFY position <= 5000
