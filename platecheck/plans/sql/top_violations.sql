-- uses: violation_counts
-- The ten most frequent violation texts, numbered.
SELECT CAST(position AS INTEGER) AS position, violation_category, frequency, restaurants_affected
FROM violation_counts
WHERE position <= 10
