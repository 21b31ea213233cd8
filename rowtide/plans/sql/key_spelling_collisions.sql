WITH
-- include: _classified
,
k AS (SELECT DISTINCT Contract_ID FROM classified WHERE outcome IN ('inserted', 'updated', 'deleted'))
SELECT upper(trim(Contract_ID)) AS folded_key, count(*)::BIGINT AS spellings, list_sort(list(Contract_ID)) AS keys
FROM k GROUP BY 1 HAVING count(*) >= 2
