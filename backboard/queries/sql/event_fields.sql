-- The typed event fields of the JSON object in the enclosing query's column "doc".
SELECT {
    'type': doc ->> 'type',
    'run_id': if(json_type(doc, 'run_id') LIKE '%BIGINT', try_cast(doc ->> 'run_id' AS BIGINT), NULL),
    'event_id': if(json_type(doc, 'event_id') LIKE '%BIGINT', try_cast(doc ->> 'event_id' AS BIGINT), NULL),
    'game_id': if(json_type(doc, 'game_id') LIKE '%BIGINT', try_cast(doc ->> 'game_id' AS BIGINT), NULL),
    'period': if(json_type(doc, 'period') LIKE '%BIGINT', try_cast(doc ->> 'period' AS BIGINT), NULL),
    'player_id': if(json_type(doc, 'player_id') LIKE '%BIGINT', try_cast(doc ->> 'player_id' AS BIGINT), NULL),
    'result': if(json_type(doc, 'result') LIKE '%BIGINT', try_cast(doc ->> 'result' AS BIGINT), NULL),
    'score_after_shot': doc ->> 'score_after_shot',
    'score_diff_after':
        if(json_type(doc, 'score_diff_after') LIKE '%BIGINT', try_cast(doc ->> 'score_diff_after' AS BIGINT), NULL),
    'score_diff_before':
        if(json_type(doc, 'score_diff_before') LIKE '%BIGINT', try_cast(doc ->> 'score_diff_before' AS BIGINT), NULL),
    'shot_type': doc ->> 'shot_type',
    'time': doc ->> 'time',
    'x': if(json_type(doc, 'x') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(doc ->> 'x' AS DOUBLE), NULL),
    'y': if(json_type(doc, 'y') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(doc ->> 'y' AS DOUBLE), NULL),
    'emitted_at': doc ->> 'emitted_at'
}
