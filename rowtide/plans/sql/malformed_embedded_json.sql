WITH
-- include: _winners

SELECT Contract_ID, 'Product_IDs' AS column_name FROM replica
    WHERE Product_IDs IS NOT NULL AND NOT coalesce(
        CASE WHEN json_valid(Product_IDs) THEN json_type(Product_IDs) = 'OBJECT' AND json_type(Product_IDs, '$.ProductIDs') = 'ARRAY' END, false)
UNION ALL
SELECT Contract_ID, 'Service_IDs' AS column_name FROM replica
    WHERE Service_IDs IS NOT NULL AND NOT coalesce(
        CASE WHEN json_valid(Service_IDs) THEN json_type(Service_IDs) = 'OBJECT' AND json_type(Service_IDs, '$.ServiceIDs') = 'ARRAY' END, false)
UNION ALL
SELECT Contract_ID, 'ContractOperations' AS column_name FROM replica
    WHERE ContractOperations IS NOT NULL AND NOT coalesce(
        CASE WHEN json_valid(ContractOperations) THEN json_type(ContractOperations) = 'OBJECT' AND json_type(ContractOperations, '$.ContractOperations') = 'OBJECT' END, false)
