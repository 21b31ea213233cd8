WITH
-- include: _classified
SELECT topic, "partition", "offset", coalesce(CAST(sequence AS VARCHAR), 'null') || '-' || coalesce(CAST(event_number AS VARCHAR), 'null') || '-' || coalesce(CAST("timestamp" AS VARCHAR), 'null') || '-' || coalesce(CAST(event_type AS VARCHAR), 'null') || '-' || coalesce(CAST(Contract_ID AS VARCHAR), 'null') AS key, coalesce(CAST(event_type AS VARCHAR), 'null') || '-' || coalesce(CAST(Contract_ID AS VARCHAR), 'null') AS processId,
       event_type, Contract_ID, sequence, event_number
FROM audit WHERE outcome IN ('inserted', 'updated', 'deleted', 'ignored')
