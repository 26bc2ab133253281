WITH docs AS (
    SELECT msg_offset,
           regexp_matches(regexp_replace(msg_value, '"([^"\\]|\\.)*"', '', 'g'), '(?i)nan|inf') AS has_bare_word,
           json_valid(msg_value) AND NOT has_bare_word AS is_json,
           if(is_json AND regexp_full_match(msg_value, '[ \t]*\{[^\r\n]*'), msg_value, NULL) AS doc
    FROM shot_messages
), typed AS (
    SELECT *, ${event_fields} AS e, if(json_exists(doc, 'type'), doc ->> 'type', 'SHOT') AS kind FROM docs
), routed AS (
    SELECT *,
           CASE WHEN doc IS NULL THEN 'bad'
                WHEN kind IS NULL OR kind NOT IN ('SHOT', 'RUN_END') THEN 'ignored'
                WHEN e.run_id IS NULL OR e.game_id IS NULL THEN 'bad'
                WHEN kind = 'SHOT' THEN 'shot'
                ELSE 'marker' END AS route
    FROM typed
)
SELECT msg_offset, route, e.*, CAST(NULL AS BIGINT) AS shots_sent FROM routed WHERE route = 'shot'
UNION ALL BY NAME
SELECT msg_offset, route, e.type, e.run_id, e.game_id, e.emitted_at,
       coalesce(if(json_type(doc, 'shots_sent') LIKE '%BIGINT', try_cast(doc ->> 'shots_sent' AS BIGINT), NULL), -1)
           AS shots_sent
FROM routed
WHERE route = 'marker'
UNION ALL BY NAME
SELECT msg_offset, route FROM routed WHERE route IN ('bad', 'ignored')
