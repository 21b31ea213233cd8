WITH
-- include: _winners
SELECT * FROM replica
