-- Inspection landing rows without whole-row duplicates.
SELECT DISTINCT * FROM inspections
