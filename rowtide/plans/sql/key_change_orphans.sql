WITH
-- include: _winners
,
pairs AS (
    SELECT DISTINCT b.sequence, b.Contract_ID AS old_contract_id, a.Contract_ID AS new_contract_id
    FROM classified b JOIN classified a ON a.sequence = b.sequence AND a.event_number = b.event_number + 1
    WHERE b.outcome = 'ignored' AND a.outcome = 'updated' AND a.Contract_ID <> b.Contract_ID
)
SELECT p.*, EXISTS (SELECT 1 FROM replica r WHERE r.Contract_ID = p.old_contract_id) AS old_still_live FROM pairs p
