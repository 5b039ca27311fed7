-- uses: distinct_inspections
-- Violation codes audited against their texts.
SELECT violation_code,
       CAST(sum(n) AS BIGINT) AS num_rows,
       count(text) AS distinct_texts,
       max(CASE WHEN rn = 1 THEN text END) AS top_text,
       sum(critical_rows) / sum(n) AS critical_share
FROM (
  SELECT *, row_number() OVER (PARTITION BY violation_code ORDER BY (text IS NULL), n DESC, text ASC) AS rn
  FROM (
    SELECT violation_code, lower(trim(violation_description, ' ')) AS text, count(*) AS n,
           sum(CASE WHEN critical_flag = 'Critical' THEN 1 ELSE 0 END) AS critical_rows
    FROM distinct_inspections
    WHERE violation_code IS NOT NULL
    GROUP BY 1, 2
  ) per_text
) ranked
GROUP BY violation_code
