"""Declared schemas of the landing tables, the message topics and the feed."""

from __future__ import annotations

from pyspark.sql import types as T

INSPECTION_COLUMNS = [
    ("camis", T.StringType()),
    ("dba", T.StringType()),
    ("boro", T.StringType()),
    ("zipcode", T.StringType()),
    ("cuisine_description", T.StringType()),
    ("inspection_date", T.DateType()),
    ("critical_flag", T.StringType()),
    ("score", T.IntegerType()),
    ("grade", T.StringType()),
    ("grade_date", T.DateType()),
    ("violation_code", T.StringType()),
    ("violation_description", T.StringType()),
    ("inspection_type", T.StringType()),
    ("bbl", T.LongType()),
]

LOT_COLUMNS = [
    ("address", T.StringType()),
    ("zipcode", T.StringType()),
    ("borough", T.StringType()),
    ("assesstot", T.DoubleType()),
    ("yearbuilt", T.IntegerType()),
    ("sanitboro", T.IntegerType()),
    ("policeprct", T.IntegerType()),
    ("comarea", T.DoubleType()),
    ("retailarea", T.DoubleType()),
    ("unitstotal", T.IntegerType()),
    ("bbl", T.LongType()),
]


def struct_of(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in columns])


INSPECTIONS = struct_of(INSPECTION_COLUMNS)
LOTS = struct_of(LOT_COLUMNS)
INSPECTION_FIELDS = [name for name, _ in INSPECTION_COLUMNS]
LOT_FIELDS = [name for name, _ in LOT_COLUMNS]

# One record of a message topic, as a Kafka source delivers it.
MESSAGES = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)
MESSAGE_POSITION = ["topic", "partition", "offset"]

# One response of the paged feed.
FEED_PAGES = T.StructType(
    [
        T.StructField("dataset", T.StringType(), True),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("page_offset", T.LongType(), True),
        T.StructField("page_limit", T.IntegerType(), True),
        T.StructField("attempt", T.IntegerType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

CLEAN_INSPECTION_FIELDS = [
    "camis",
    "dba",
    "boro",
    "zipcode",
    "cuisine_description",
    "inspection_date",
    "is_critical",
    "score",
    "grade",
    "grade_date",
    "violation_description",
    "inspection_type",
    "bbl",
]

ANALYSIS_FIELDS = [
    "camis",
    "restaurant_name",
    "borough",
    "zipcode",
    "cuisine_description",
    "property_value",
    "year_built",
    "retailarea",
    "policeprct",
    "inspection_date",
    "is_critical",
    "score",
    "grade",
    "grade_date",
    "inspection_type",
    "inspection_year",
    "inspection_month",
    "violation_description",
    "score_category",
    "building_age_at_inspection",
]

_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
}


def columns_of(spec: str) -> T.StructType:
    """A schema from ``"name type, name type"`` with the simple types above."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Report schemas, used when exported reports are read back from CSV.
CUISINE_REPORT = columns_of(
    "cuisine string, num_restaurants bigint, total_inspections bigint, avg_score double, "
    "critical_violation_rate double, grade_a_rate double, grade_b_rate double, "
    "grade_c_rate double, score_std_dev double"
)
BOROUGH_REPORT = columns_of(
    "borough string, num_restaurants bigint, total_inspections bigint, avg_score double, "
    "median_score double, critical_violation_rate double, grade_a_pct double, "
    "grade_b_pct double, grade_c_pct double, restaurants_with_critical_violations bigint"
)
MONTHLY_REPORT = columns_of(
    "inspection_year int, inspection_month int, num_inspections bigint, avg_score double, "
    "critical_rate double, num_restaurants_inspected bigint"
)
ANOMALY_REPORT = columns_of(
    "camis string, restaurant_name string, borough string, cuisine_description string, "
    "num_inspections bigint, avg_score double, score_std_dev double, score_range int, "
    "critical_rate double, first_inspection date, last_inspection date, anomaly_type string"
)
PROPERTY_REPORT = columns_of(
    "property_value_range string, num_restaurants bigint, total_inspections bigint, "
    "avg_score double, critical_rate double, grade_a_rate double, score_volatility double"
)
VIOLATION_REPORT = columns_of(
    "violation_category string, frequency bigint, restaurants_affected bigint, "
    "is_critical_rate double"
)
ANALYSIS = columns_of(
    "camis string, restaurant_name string, borough string, zipcode string, "
    "cuisine_description string, property_value double, year_built int, retailarea double, "
    "policeprct int, inspection_date date, is_critical int, score int, grade string, "
    "grade_date date, inspection_type string, inspection_year int, inspection_month int, "
    "violation_description string, score_category string, building_age_at_inspection double"
)
