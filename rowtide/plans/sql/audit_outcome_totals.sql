WITH
-- include: _classified
SELECT outcome, count(*) AS messages FROM audit GROUP BY outcome
