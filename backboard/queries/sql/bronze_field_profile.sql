WITH objects AS MATERIALIZED (
    FROM bronze_lines
    WHERE json_valid(line_text) AND regexp_matches(line_text, '^\s*\{')
      AND NOT regexp_matches(regexp_replace(line_text, '"([^"\\]|\\.)*"', '', 'g'), '(?i)nan|inf')
), entries AS (
    SELECT object_path, line_no, entry.key AS field_name, arg_max(entry.type, entry.id) AS kind
    FROM objects, json_each(line_text) AS entry
    GROUP BY ALL
)
SELECT field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS value_kind,
       count(*) AS line_count,
       count(DISTINCT object_path) AS file_count,
       field_name IN ('type', 'run_id', 'event_id', 'game_id', 'period', 'player_id', 'result', 'score_after_shot',
                      'score_diff_after', 'score_diff_before', 'shot_type', 'time', 'x', 'y', 'emitted_at') AS in_schema
FROM entries
GROUP BY field_name, value_kind
