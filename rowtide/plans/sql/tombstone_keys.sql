WITH
-- include: _winners
SELECT Contract_ID, sequence, event_number FROM winners WHERE event_type = 'delete'
