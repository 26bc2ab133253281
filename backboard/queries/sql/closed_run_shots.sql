-- The shot messages of the runs that have a marker.
WITH routed AS ${routed_messages}
SELECT *, DATE '2024-02-01' AS date
FROM routed SEMI JOIN (FROM routed WHERE route = 'marker') USING (game_id, run_id)
WHERE route = 'shot'
