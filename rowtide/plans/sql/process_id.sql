WITH
-- include: _classified
SELECT topic, "partition", "offset", coalesce(CAST(event_type AS VARCHAR), 'null') || '-' || coalesce(CAST(Contract_ID AS VARCHAR), 'null') AS process_id FROM audit
WHERE outcome IN ('inserted', 'updated', 'deleted', 'ignored', 'invalid_key')
