WITH
-- include: _winners
SELECT Contract_ID, event_type, sequence, event_number FROM winners
WHERE NOT (event_type = 'delete' AND (sequence IS NULL OR sequence < 704800000))
