-- uses: violation_counts
-- The thirty most frequent violation texts.
SELECT violation_category, frequency, restaurants_affected, is_critical_rate
FROM violation_counts
WHERE position <= 30
