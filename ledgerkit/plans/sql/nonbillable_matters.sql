-- Matters whose agreement, ignoring case and trailing blanks, is N or B.
SELECT matter_id, agreement
FROM matter
WHERE upper(rtrim(agreement)) IN ('N', 'B')
