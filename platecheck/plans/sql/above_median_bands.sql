-- uses: property_value_report
-- Value bands whose critical rate is above the bands' median.
SELECT property_value_range, critical_rate,
       median(critical_rate) OVER () AS median_rate,
       critical_rate > median(critical_rate) OVER () AS above_median
FROM property_value_report
