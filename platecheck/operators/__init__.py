"""DataFrame -> DataFrame operators: cleaning, joins, reports and chart data."""
