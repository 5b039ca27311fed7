-- uses: violation_counts
-- Chart table of the ten most frequent violation texts.
SELECT CAST(position AS INTEGER) AS position, violation_category, frequency, restaurants_affected,
       is_critical_rate
FROM violation_counts
WHERE position <= 10
