-- uses: cuisine_performance
-- The fifteen cuisines with the highest mean score.
SELECT CAST(position AS INTEGER) AS position, cuisine, array_to_string(list_transform(regexp_extract_all(cuisine, '(\p{L}+|\P{L}+)'), lambda t: CASE WHEN regexp_matches(t, '^\p{L}') THEN upper(substring(t, 1, 1)) || lower(substring(t, 2)) ELSE t END), '') AS cuisine_label,
       avg_score, num_restaurants, critical_violation_rate
FROM (
  SELECT *, row_number() OVER (ORDER BY avg_score DESC NULLS LAST, cuisine ASC) AS position
  FROM cuisine_performance
) ranked
WHERE position <= 15
