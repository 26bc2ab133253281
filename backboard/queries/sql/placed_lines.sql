-- The bronze lines inside run folders, with what their path and their text say.
WITH docs AS (
    SELECT *, if(json_valid(line_text) AND regexp_matches(line_text, '^\s*\{'), line_text, NULL) AS doc
    FROM bronze_lines
    WHERE regexp_matches(object_path, 'game_id=\d+/run_id=\d+/')
)
SELECT object_path, line_text, ${event_fields} AS e,
       try_cast(regexp_extract(object_path, 'game_id=(\d+)/run_id=(\d+)/', 1) AS BIGINT) AS folder_game,
       try_cast(regexp_extract(object_path, 'game_id=(\d+)/run_id=(\d+)/', 2) AS BIGINT) AS folder_run,
       try_cast(regexp_extract(object_path, '/date=(\d{4}-\d\d-\d\d)/', 1) AS DATE) AS date
FROM docs
