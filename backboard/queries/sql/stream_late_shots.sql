WITH routed AS ${routed_messages}, closing AS (
    FROM routed WHERE route = 'marker' QUALIFY row_number() OVER (PARTITION BY game_id, run_id ORDER BY msg_offset) = 1
)
SELECT shot.msg_offset, game_id, run_id, shot.event_id, closing.msg_offset AS marker_offset,
       epoch_us(shot.received_at) - epoch_us(closing.received_at) AS delay_micros
FROM routed shot JOIN closing USING (game_id, run_id)
WHERE shot.route = 'shot' AND shot.msg_offset > closing.msg_offset
