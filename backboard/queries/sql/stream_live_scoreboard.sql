SELECT game_id, run_id, count(DISTINCT event_id) OVER (PARTITION BY game_id, run_id) AS shots_seen,
       event_id, period, time, score_after_shot, score_diff_after
FROM ${event_decode}
WHERE route = 'shot' AND event_id IS NOT NULL AND score_after_shot IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY game_id
    ORDER BY run_id DESC, period DESC NULLS LAST, time DESC NULLS LAST, event_id DESC, msg_offset DESC
) = 1
