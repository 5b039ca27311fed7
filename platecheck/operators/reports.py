"""Reports over the analysis table.

Every report is one aggregation.  Reports carry no global sort unless the
order is part of the result (top-k lists); a sort would cost a sampling
pass and a range shuffle for nothing.  Spark combines partial aggregates on the
map side before the shuffle, so a group holding a large share of the rows
(one chain name, one borough, one cuisine) reaches the exchange as one
partial row per map task rather than as all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platecheck.functions.columns import (
    NORMAL,
    anomaly_type,
    rate,
    value_band,
)
from platecheck.operators.ordering import ascending, first_per_group
from platecheck.operators.partitioning import gather

RESTAURANT_KEYS = ["camis", "restaurant_name", "borough", "cuisine_description"]


def _critical() -> Column:
    return F.col("is_critical") == 1


def _grade_is(letter: str) -> Column:
    return F.col("grade") == letter


def outcome_aggregates() -> list[Column]:
    """Restaurants, rows, mean score and critical rate of a group."""
    return [
        F.count_distinct("camis").alias("num_restaurants"),
        F.count(F.lit(1)).alias("num_rows"),
        F.avg("score").alias("avg_score"),
        rate(_critical()).alias("critical_rate"),
    ]


def cuisine_performance(df: DataFrame, min_restaurants: int = 20) -> DataFrame:
    """Cuisines with at least ``min_restaurants`` restaurants: size, mean
    score, critical rate, grade mix and score spread."""
    return (
        df.where(F.col("cuisine_description").isNotNull())
        .groupBy(F.col("cuisine_description").alias("cuisine"))
        .agg(
            F.count_distinct("camis").alias("num_restaurants"),
            F.count(F.lit(1)).alias("total_inspections"),
            F.avg("score").alias("avg_score"),
            rate(_critical()).alias("critical_violation_rate"),
            rate(_grade_is("A")).alias("grade_a_rate"),
            rate(_grade_is("B")).alias("grade_b_rate"),
            rate(_grade_is("C")).alias("grade_c_rate"),
            F.stddev_samp("score").alias("score_std_dev"),
        )
        .where(F.col("num_restaurants") >= min_restaurants)
    )


def borough_comparison(df: DataFrame) -> DataFrame:
    """Boroughs by size, mean and median score, critical rate, grade shares
    and restaurants with at least one critical row.

    Rows are first counted per restaurant, so that restaurants needn't be
    told apart again.  The median comes from the number of rows of each
    score.  The two parts are joined over a handful of boroughs."""
    placed = df.where(F.col("borough").isNotNull())
    restaurants = placed.groupBy("borough", "camis").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("score").alias("score"),
        F.count("score").alias("scored"),
        F.count_if(_critical()).alias("critical"),
        *[F.count_if(_grade_is(letter)).alias(letter) for letter in "ABC"],
    )
    rows = F.sum("n")
    totals = restaurants.groupBy("borough").agg(
        F.count("camis").alias("num_restaurants"),
        rows.alias("total_inspections"),
        F.try_divide(F.sum("score"), F.sum("scored")).alias("avg_score"),
        (F.sum("critical") / rows).alias("critical_violation_rate"),
        *[(F.sum(letter) / rows).alias(f"grade_{letter.lower()}_pct") for letter in "ABC"],
        F.count_if((F.col("critical") > 0) & F.col("camis").isNotNull()).alias(
            "restaurants_with_critical_violations"
        ),
    )
    scores = placed.where(F.col("score").isNotNull()).groupBy("borough", "score").count()
    medians = scores.groupBy("borough").agg(
        F.percentile("score", 0.5, F.col("count")).alias("median_score")
    )
    return totals.join(medians, "borough", "left").select(
        "borough", "num_restaurants", "total_inspections", "avg_score", "median_score",
        "critical_violation_rate", "grade_a_pct", "grade_b_pct", "grade_c_pct",
        "restaurants_with_critical_violations",
    )


def monthly_trends(df: DataFrame) -> DataFrame:
    """Rows, mean score, critical rate and restaurants per calendar month;
    months without rows are absent."""
    return (
        df.groupBy("inspection_year", "inspection_month")
        .agg(
            F.count(F.lit(1)).alias("num_inspections"),
            F.avg("score").alias("avg_score"),
            rate(_critical()).alias("critical_rate"),
            F.count_distinct("camis").alias("num_restaurants_inspected"),
        )
    )


def restaurant_stats(df: DataFrame, min_rows: int = 5) -> DataFrame:
    """Per restaurant with at least ``min_rows`` rows: score statistics,
    critical rate, first and last visit, and the anomaly rule it meets."""
    stats = (
        df.groupBy(*RESTAURANT_KEYS)
        .agg(
            F.count(F.lit(1)).alias("num_inspections"),
            F.avg("score").alias("avg_score"),
            F.stddev_samp("score").alias("score_std_dev"),
            (F.max("score") - F.min("score")).cast("int").alias("score_range"),
            rate(_critical()).alias("critical_rate"),
            F.min("inspection_date").alias("first_inspection"),
            F.max("inspection_date").alias("last_inspection"),
        )
        .where(F.col("num_inspections") >= min_rows)
    )
    return stats.withColumn(
        "anomaly_type",
        anomaly_type(
            F.col("score_std_dev"),
            F.col("critical_rate"),
            F.col("avg_score"),
            F.col("score_range"),
        ),
    )


def top_anomalies(stats: DataFrame, n: int = 500) -> DataFrame:
    """The ``n`` anomalous restaurants (``Normal`` excluded) with the highest
    critical rate, then mean score.  Sort and limit stay adjacent so Spark
    plans a bounded top-k instead of a full sort."""
    return (
        stats.where(F.col("anomaly_type") != NORMAL)
        .orderBy(
            F.col("critical_rate").desc_nulls_last(),
            F.col("avg_score").desc_nulls_last(),
            *ascending(RESTAURANT_KEYS),
        )
        .limit(n)
    )


def anomaly_type_counts(stats: DataFrame) -> DataFrame:
    """Restaurants and mean critical rate per anomaly type, Normal included."""
    return stats.groupBy("anomaly_type").agg(
        F.count(F.lit(1)).alias("num_restaurants"),
        F.avg("critical_rate").alias("avg_critical_rate"),
    )


def property_value_report(df: DataFrame) -> DataFrame:
    """Outcomes per assessed-value band over rows with a value; the
    ``Unknown`` band therefore never appears."""
    return (
        df.where(F.col("property_value").isNotNull())
        .groupBy(value_band(F.col("property_value")).alias("property_value_range"))
        .agg(
            F.count_distinct("camis").alias("num_restaurants"),
            F.count(F.lit(1)).alias("total_inspections"),
            F.avg("score").alias("avg_score"),
            rate(_critical()).alias("critical_rate"),
            rate(_grade_is("A")).alias("grade_a_rate"),
            F.stddev_samp("score").alias("score_volatility"),
        )
    )


def violation_counts(df: DataFrame, n: int | None = 30) -> DataFrame:
    """Rows, restaurants and critical rate per full violation text, the
    ``n`` most frequent first (ties by text); keeps the full text in
    ``violation_text`` for later ordering.

    Most restaurants have a text once, so rows are brought together by
    restaurant before they are counted, in parts of bounded size; the counts
    then add up."""
    cited = df.where(F.col("violation_description").isNotNull()).select(
        "camis", F.col("violation_description").alias("violation_text"), "is_critical"
    )
    restaurants = gather(cited, "camis", df.count()).groupBy("camis", "violation_text").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(_critical()).alias("critical")
    )
    counts = restaurants.groupBy("violation_text").agg(
        F.sum("n").alias("frequency"),
        F.count("camis").alias("restaurants_affected"),
        (F.sum("critical") / F.sum("n")).alias("is_critical_rate"),
    )
    ordered = counts.orderBy(F.col("frequency").desc(), F.col("violation_text").asc())
    return ordered.limit(n) if n is not None else ordered


def violation_frequency(df: DataFrame, n: int = 30, label_length: int = 100) -> DataFrame:
    """The ``n`` most frequent violation texts, labelled by their first
    ``label_length`` characters; two texts may share a label."""
    return violation_label(violation_counts(df, n), label_length).drop("violation_text")


def violation_label(counts: DataFrame, label_length: int = 100) -> DataFrame:
    """Violation counts labelled by the first ``label_length`` characters of their text."""
    return counts.select(
        "violation_text",
        F.substr(F.col("violation_text"), F.lit(1), F.lit(label_length)).alias(
            "violation_category"
        ),
        "frequency",
        "restaurants_affected",
        "is_critical_rate",
    )


def grouped_outcomes(df: DataFrame, keys: list[str | Column]) -> DataFrame:
    """Restaurants, rows, mean score and critical rate per group."""
    return df.groupBy(*keys).agg(*outcome_aggregates())


def borough_monthly_trends(df: DataFrame) -> DataFrame:
    """Outcomes per borough and calendar month."""
    return grouped_outcomes(
        df.where(F.col("borough").isNotNull()),
        ["borough", "inspection_year", "inspection_month"],
    ).select(
        "borough",
        "inspection_year",
        "inspection_month",
        "num_restaurants",
        "num_rows",
        "avg_score",
        "critical_rate",
    )


def zipcode_report(df: DataFrame) -> DataFrame:
    """Outcomes and grade A share per postal code, with no minimum size."""
    return (
        df.where(F.col("zipcode").isNotNull())
        .groupBy("zipcode")
        .agg(*outcome_aggregates(), rate(_grade_is("A")).alias("grade_a_rate"))
    )


def cuisine_borough_matrix(df: DataFrame) -> DataFrame:
    """Outcomes per cuisine and borough pair."""
    return grouped_outcomes(
        df.where(F.col("cuisine_description").isNotNull() & F.col("borough").isNotNull()),
        ["cuisine_description", "borough"],
    )


def building_age_report(df: DataFrame, step: int = 10) -> DataFrame:
    """Outcomes per building age at the visit, in ``step``-year steps."""
    age = F.col("building_age_at_inspection")
    decade = (F.floor(age / step) * step).cast("int").alias("age_decade")
    return grouped_outcomes(df.where(age.isNotNull()), [decade])


def precinct_report(df: DataFrame) -> DataFrame:
    """Outcomes and mean retail area per police precinct."""
    return (
        df.where(F.col("policeprct").isNotNull())
        .groupBy("policeprct")
        .agg(*outcome_aggregates(), F.avg("retailarea").alias("mean_retailarea"))
    )


def chain_report(df: DataFrame, min_locations: int = 2) -> DataFrame:
    """Names shared by at least ``min_locations`` restaurant ids."""
    return (
        df.groupBy("restaurant_name")
        .agg(
            F.count_distinct("camis").alias("locations"),
            F.count(F.lit(1)).alias("num_rows"),
            F.avg("score").alias("avg_score"),
            rate(_critical()).alias("critical_rate"),
            rate(_grade_is("A")).alias("grade_a_rate"),
        )
        .where(F.col("locations") >= min_locations)
    )


def inspection_type_report(df: DataFrame) -> DataFrame:
    """Rows, visits, mean score and critical rate per kind of visit."""
    return df.groupBy("inspection_type").agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.count_distinct("camis", "inspection_date").alias("visits"),
        F.avg("score").alias("avg_score"),
        rate(_critical()).alias("critical_rate"),
    )


def grade_score_mismatch(df: DataFrame) -> DataFrame:
    """Recorded letter grade against the category implied by the score."""
    return (
        df.where(F.col("grade").isin("A", "B", "C"))
        .groupBy("grade", "score_category")
        .agg(
            F.count(F.lit(1)).alias("num_rows"),
            F.count_distinct("camis").alias("num_restaurants"),
        )
        .withColumn("agrees", F.startswith(F.col("score_category"), F.col("grade")))
    )


def restaurant_latest_grade(df: DataFrame) -> DataFrame:
    """Each restaurant's most recent letter grade."""
    graded = df.where(F.col("grade").isin("A", "B", "C")).select(
        "camis", "grade", "inspection_date", "grade_date"
    )
    order = [
        F.col("inspection_date").desc_nulls_last(),
        F.col("grade_date").desc_nulls_last(),
        F.col("grade").asc_nulls_last(),
    ]
    return first_per_group(graded, ["camis"], order)


def visit_score_history(df: DataFrame) -> DataFrame:
    """Each visit's score (the highest of its rows) beside the restaurant's
    previous visit.  The window partitions the visits by restaurant; a
    restaurant has at most one visit per day, so no window partition holds
    more rows than the calendar has days, however large the table grows."""
    visits = (
        df.where(F.col("score").isNotNull())
        .groupBy("camis", "inspection_date")
        .agg(F.max("score").alias("score"))
    )
    by_date = Window.partitionBy("camis").orderBy("inspection_date")
    previous_date = F.lag("inspection_date").over(by_date)
    previous_score = F.lag("score").over(by_date)
    return (
        visits.withColumn("previous_date", previous_date)
        .withColumn("previous_score", previous_score)
        .select(
            "camis",
            "inspection_date",
            "score",
            "previous_date",
            "previous_score",
            (F.col("score") - F.col("previous_score")).alias("score_change"),
            F.datediff("inspection_date", "previous_date").alias("days_since_previous"),
        )
    )


def repeat_violations(df: DataFrame) -> DataFrame:
    """Violations a restaurant was cited for again at its next visit.

    Repeated rows go first, combined before they are shuffled.  Visits are
    then numbered within each restaurant, and a text repeats where the visit
    that last had it is the one before.  A restaurant has at most one visit
    per day, so its rows are bounded by the calendar.  One row per restaurant
    and text that repeated: how many consecutive-visit repeats, and the visit
    dates of the first and last repeat.
    """
    cited = df.select("camis", "inspection_date", "violation_description").distinct()
    visits = Window.partitionBy("camis").orderBy("inspection_date")
    same_text = Window.partitionBy("camis", "violation_description").orderBy("visit_no")
    numbered = cited.withColumn("visit_no", F.dense_rank().over(visits))
    numbered = numbered.where(F.col("violation_description").isNotNull() & F.col("camis").isNotNull())
    repeated = numbered.withColumn("earlier", F.lag("visit_no").over(same_text))
    return (
        repeated.where(F.col("earlier") == F.col("visit_no") - 1)
        .groupBy("camis", "violation_description")
        .agg(
            F.count(F.lit(1)).alias("repeats"),
            F.min("inspection_date").alias("first_repeat"),
            F.max("inspection_date").alias("last_repeat"),
        )
    )


def grade_change_after_reinspection(visits: DataFrame) -> DataFrame:
    """How often a restaurant's letter grade improved, worsened or stayed
    the same from its previous graded visit, per borough and year of the
    later visit.

    Input is the visit-grain analysis table (one row per visit, repeated
    only by the lot join), so each visit's grade is its latest graded row.
    Grades compare as letters, ``A`` best.  The previous graded visit comes
    from a window per restaurant, bounded by one visit per day; removing the
    repeated rows shares its shuffle.
    """
    graded = (
        visits.where(F.col("grade").isin("A", "B", "C"))
        .select("camis", "borough", "inspection_date", "inspection_year", "grade")
        .repartition("camis")
        .distinct()
    )
    previous = F.lag("grade").over(Window.partitionBy("camis").orderBy("inspection_date"))
    paired = graded.withColumn("previous_grade", previous).where(
        F.col("previous_grade").isNotNull()
    )
    change = (
        F.when(F.col("grade") < F.col("previous_grade"), F.lit("improved"))
        .when(F.col("grade") > F.col("previous_grade"), F.lit("worsened"))
        .otherwise(F.lit("same"))
    )
    return paired.groupBy("borough", "inspection_year", change.alias("change")).agg(
        F.count(F.lit(1)).alias("num_visits")
    )


def reinspection_interval_report(visits: DataFrame, poor_score: int = 28) -> DataFrame:
    """How quickly a poor visit (score ``poor_score`` or more) is followed by
    the restaurant's next visit, per borough and year of the poor visit:
    poor visits, those followed by another visit, and the mean and median
    days until it.

    Input is the visit-grain analysis table (one row per visit, repeated
    only by the lot join).  The next visit comes from a window per
    restaurant, bounded by one visit per day; removing the repeated rows
    shares its shuffle.
    """
    distinct_visits = (
        visits.select("camis", "borough", "inspection_date", "inspection_year", "score")
        .repartition("camis")
        .distinct()
    )
    following = F.lead("inspection_date").over(
        Window.partitionBy("camis").orderBy("inspection_date")
    )
    poor = (
        distinct_visits.withColumn("next_visit", following)
        .where(F.col("score") >= poor_score)
        .withColumn("days_to_next", F.datediff("next_visit", "inspection_date"))
    )
    return poor.groupBy("borough", "inspection_year").agg(
        F.count(F.lit(1)).alias("poor_visits"),
        F.count("next_visit").alias("followed_up"),
        F.avg("days_to_next").alias("avg_days_to_next"),
        F.median("days_to_next").alias("median_days_to_next"),
    )


def codes_per_visit(cited: DataFrame) -> DataFrame:
    """The distinct violation ``codes`` of each visit that has any."""
    known = cited.dropna(subset=["camis", "inspection_date", "violation_code"])
    return known.groupBy("camis", "inspection_date").agg(
        F.array_sort(F.collect_set("violation_code")).alias("codes")
    )


def violations_cited_together(cited: DataFrame) -> DataFrame:
    """Every pair of violation codes cited at one visit, with how much more
    often than chance (``lift``) both are.

    Input rows are citations with ``camis``, ``inspection_date`` and
    ``violation_code``.  A visit's codes are distinct, so its pairs are
    bounded by the code list.  A code is also paired with itself, which gives
    its own visits, and the pair of a visit's first code counts the visit;
    what follows works on the small table of pairs.
    """
    visits = codes_per_visit(cited)
    firsts = visits.select("codes", F.posexplode("codes").alias("at", "first_code"))
    rest = F.slice("codes", F.col("at") + 1, F.size("codes"))
    pairs = firsts.select("at", "first_code", F.explode(rest).alias("second_code"))
    itself = F.col("first_code") == F.col("second_code")
    counts = pairs.groupBy("first_code", "second_code").agg(
        F.count(F.lit(1)).alias("visits_together"),
        F.count_if(itself & (F.col("at") == 0)).alias("_visits"),
    )
    own = F.when(itself, F.col("visits_together"))
    measured = counts.select(
        "first_code",
        "second_code",
        F.max(own).over(Window.partitionBy("first_code")).alias("visits_first"),
        F.max(own).over(Window.partitionBy("second_code")).alias("visits_second"),
        "visits_together",
        F.sum("_visits").over(Window.partitionBy(F.lit(0))).alias("_visits"),
    )
    expected = F.col("visits_first").cast("double") * F.col("visits_second")
    lift = F.col("visits_together").cast("double") * F.col("_visits") / expected
    return measured.where(~itself).withColumn("lift", lift).drop("_visits")


def grades_on_display(df: DataFrame) -> DataFrame:
    """Restaurants holding an A, B or C at each month's end per borough, a
    grade being held until the next graded visit.

    Each restaurant adds itself where its grade begins and takes itself away
    where the next one does, so a month without a visit costs no row.  The
    running sums and the months between run over the small table of changes
    per borough and month.
    """
    graded = df.where(F.col("grade").isin("A", "B", "C") & F.col("borough").isNotNull())
    monthly = graded.select(
        "camis", "borough", "grade", "inspection_date", "grade_date",
        F.trunc("inspection_date", "month").alias("month"),
    )
    order = [F.col("inspection_date").desc(), F.col("grade_date").desc_nulls_last(), F.col("grade"), F.col("borough")]
    held = first_per_group(monthly, ["camis", "month"], order)
    until = F.lead("month").over(Window.partitionBy("camis").orderBy("month"))
    begins = F.struct(F.col("month").alias("month"), F.lit(1).alias("change"))
    ends = F.struct(F.col("until").alias("month"), F.lit(-1).alias("change"))
    changes = held.withColumn("until", until).select("borough", "grade", F.inline(F.array(begins, ends)))
    per_month = changes.where(F.col("month").isNotNull()).groupBy("borough", "month").agg(
        *[F.sum(F.when(_grade_is(g), F.col("change")).otherwise(0)).alias(g) for g in "ABC"]
    )
    by_month = Window.partitionBy("borough").orderBy("month")
    last = F.max("month").over(Window.partitionBy(F.lit(0)))
    stays = per_month.select(
        "borough",
        "month",
        *[F.sum(g).over(by_month).alias(f"grade_{g.lower()}") for g in "ABC"],
        F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last).alias("through"),
    )
    months = F.explode(F.expr("sequence(month, through, interval 1 month)"))
    holders = F.col("grade_a") + F.col("grade_b") + F.col("grade_c")
    return (
        stays.where(holders > 0)
        .select("borough", "grade_a", "grade_b", "grade_c", months.alias("month"))
        .select(
            F.last_day("month").alias("month_end"),
            "borough",
            "grade_a",
            "grade_b",
            "grade_c",
            (F.col("grade_a") / holders).alias("share_a"),
        )
    )
