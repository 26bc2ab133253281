-- Decoded messages with their text and their time of arrival in UTC.
SELECT d.*, m.msg_value, m.received_at AT TIME ZONE 'UTC' AS received_at
FROM ${event_decode} d JOIN shot_messages m USING (msg_offset)
