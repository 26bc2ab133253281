-- The source's shots, each with its place in its game.
SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY period NULLS FIRST, time NULLS FIRST, id) AS seq
FROM shots
WHERE game_id IS NOT NULL
