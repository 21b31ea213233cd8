WITH
-- include: _classified
SELECT topic, "partition", "offset", event_type FROM audit WHERE outcome = 'invalid_key'
