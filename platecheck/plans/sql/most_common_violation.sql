-- uses: violation_counts
-- The most frequent violation text.
SELECT substring(violation_text, 1, 60) AS label, frequency, restaurants_affected
FROM violation_counts
WHERE position = 1
