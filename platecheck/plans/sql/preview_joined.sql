-- uses: prepare_joined_names
-- Five rows of the joined table with the smallest names.
SELECT * FROM prepare_joined_names ORDER BY dba ASC NULLS LAST LIMIT 5
