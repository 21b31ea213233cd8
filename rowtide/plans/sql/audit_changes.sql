WITH
-- include: _classified
SELECT topic, "partition", "offset", outcome, event_type, Contract_ID FROM audit
