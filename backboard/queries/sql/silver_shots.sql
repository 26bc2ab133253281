WITH landed AS (FROM shot_events)
FROM ${cleaned_events}
