WITH
-- include: _classified
SELECT topic, "partition", "offset", value, outcome FROM audit
WHERE outcome IN ('invalid_json', 'invalid_event_type', 'invalid_key')
