-- The call log with each visit once.
SELECT DISTINCT * FROM calls
