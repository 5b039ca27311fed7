"""Joins of inspections to tax lots and the derived analysis columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecheck.functions.columns import building_age, score_category
from platecheck.operators import clean
from platecheck.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_bounded,
    left_join_small_side,
    skew_split_left_join,
)
from platecheck.operators.ordering import ascending, first_per_group
from platecheck.operators.partitioning import in_gathered_parts
from platecheck.schemas import ANALYSIS_FIELDS, INSPECTION_FIELDS

# Lot columns carried by the name-level join, with the lot's zipcode renamed.
JOINED_LOT_FIELDS = [
    "lot_zipcode",
    "borough",
    "assesstot",
    "yearbuilt",
    "sanitboro",
    "policeprct",
    "comarea",
    "retailarea",
    "unitstotal",
]

# Inspection rows whose lot id can never match a cleaned lot (NULL or not
# positive) get a distinct negative join key instead of sharing one, so the
# shuffle spreads them over all partitions instead of one.
_UNMATCHABLE_SPREAD = 1 << 16


def lot_join_key(bbl, *spread_by):
    """Join key toward cleaned lots (whose ids are all positive)."""
    spread = F.pmod(F.xxhash64(*spread_by), F.lit(_UNMATCHABLE_SPREAD))
    return F.when(bbl > 0, bbl).otherwise(-1 - spread)


def recent_inspections(df: DataFrame, since: dt.date = dt.date(2015, 1, 1)) -> DataFrame:
    """Visits on or after ``since``; written as a date comparison so that the
    filter reaches the Parquet scan."""
    return df.where(F.col("inspection_date") >= F.lit(since))


def analysis_dataset(
    clean_inspections: DataFrame,
    clean_lots: DataFrame,
    since: dt.date = dt.date(2015, 1, 1),
    lot_row_bound: int | None = None,
    hot_lot_ids: DataFrame | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """The 20-column analysis table: recent cleaned inspections left-joined
    to cleaned lots on ``bbl`` (k matching lots give k rows, none gives NULL
    lot columns), with calendar fields, score category and building age.

    ``lot_row_bound`` is a proven upper bound of the lot rows; when it is
    within ``max_broadcast_rows`` the lots are broadcast and the inspections
    never shuffle for the join.  Otherwise, given ``hot_lot_ids`` (lot ids
    that hold a large share of inspection rows, such as a food hall), the
    join splits those ids over many tasks."""
    joined = left_join_small_side(
        _with_lot_key(recent_inspections(clean_inspections, since)),
        _analysis_lots(clean_lots),
        "_lot_key",
        row_bound=lot_row_bound,
        hot=None if hot_lot_ids is None else _as_lot_keys(hot_lot_ids),
        spread_by=_SPREAD_BY,
        max_broadcast_rows=max_broadcast_rows,
    )
    return _analysis_columns(joined)


def analysis_of_landed(
    landed: DataFrame,
    rows: int,
    clean_lots: DataFrame,
    hot_lot_ids: DataFrame,
    since: dt.date = dt.date(2015, 1, 1),
) -> DataFrame:
    """``analysis_dataset`` of ``rows`` landing rows, for more lots than may be
    broadcast.  Whole-row duplicates share their lot id, so they are removed
    in the shuffle of the lot join and the inspections are shuffled once."""

    def distinct_cleaned(df: DataFrame, keys: list[str]) -> DataFrame:
        return clean.clean_inspections(clean.distinct_rows(df), keep=keys)

    # Cleaning drops these rows too, but only once they have been shuffled.
    usable = landed.dropna(subset=["camis", "dba", "inspection_date", "score"])
    joined = skew_split_left_join(
        _with_lot_key(recent_inspections(usable, since)),
        _analysis_lots(clean_lots),
        "_lot_key",
        _as_lot_keys(hot_lot_ids),
        spread_by=_SPREAD_BY,
        prepare=distinct_cleaned,
        big_rows=rows,
    )
    return _analysis_columns(joined)


# Columns by whose values the rows of a hot lot id are dealt out.
_SPREAD_BY = ["camis", "inspection_date", "score"]


def _with_lot_key(inspections: DataFrame) -> DataFrame:
    key = lot_join_key(F.col("bbl"), F.col("camis"), F.col("inspection_date"))
    return inspections.withColumn("_lot_key", key)


def _as_lot_keys(lot_ids: DataFrame) -> DataFrame:
    return lot_ids.select(F.col("bbl").alias("_lot_key"))


def _analysis_lots(clean_lots: DataFrame) -> DataFrame:
    return clean_lots.select(
        F.col("bbl").alias("_lot_key"),
        F.col("assesstot").alias("property_value"),
        F.col("yearbuilt").alias("year_built"),
        "retailarea",
        "policeprct",
    )


def _analysis_columns(joined: DataFrame) -> DataFrame:
    return joined.select(
        "camis",
        F.col("dba").alias("restaurant_name"),
        F.col("boro").alias("borough"),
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
        F.year("inspection_date").alias("inspection_year"),
        F.month("inspection_date").alias("inspection_month"),
        "violation_description",
        score_category(F.col("score")).alias("score_category"),
        building_age(F.col("year_built"), F.col("inspection_date")).alias(
            "building_age_at_inspection"
        ),
    ).select(*ANALYSIS_FIELDS)


def join_assessed_lots(inspections: DataFrame, lots: DataFrame) -> DataFrame:
    """Every inspection row joined to every lot row of its ``bbl`` that has
    an assessed value (zero included; a NULL id never matches): the 14
    inspection columns, then the lot's columns other than its address and
    id, its zipcode as ``lot_zipcode``.  A lot id with k lot rows gives k
    rows per inspection row."""
    assessed = lots.where(F.col("assesstot").isNotNull()).select(
        "bbl", F.col("zipcode").alias("lot_zipcode"), *JOINED_LOT_FIELDS[1:]
    )
    return inspections.join(assessed, on="bbl", how="inner").select(
        *INSPECTION_FIELDS, *JOINED_LOT_FIELDS
    )


def latest_joined_per_name(
    inspections: DataFrame,
    lots: DataFrame,
    lot_row_bound: int | None = None,
    hot_lot_ids: DataFrame | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    inspection_rows: int | None = None,
) -> DataFrame:
    """Inspections inner-joined to lots that have an assessed value, reduced
    to the newest row per restaurant name (``dba``; NULL is one group).

    Ties after the visit date go to the smallest remaining columns in output
    order, inspection columns before lot columns.  Because every inspection
    column ranks ahead of every lot column, the winner is the best matching
    inspection row joined to the best lot of its ``bbl``.  Computing those two
    separately gives the same row without ever materializing the fan-out of
    a lot id shared by many restaurants and many lot rows.

    Only the newest row per name and lot id can win, so only these are matched
    with the lots.  Each task sorts its rows to send on only the newest.  Given the
    number of ``inspection_rows``, these are dealt out by restaurant first, so that
    no task sorts all rows of a large file.
    """
    order = [
        F.col("inspection_date").desc_nulls_last(),
        *ascending(c for c in INSPECTION_FIELDS if c not in ("dba", "inspection_date")),
    ]

    def newest_per_lot(df: DataFrame) -> DataFrame:
        return first_per_group(df, ["dba", "bbl"], order)

    candidates = inspections.where(F.col("bbl").isNotNull())
    if inspection_rows is None:
        candidates = newest_per_lot(candidates)
    else:
        # Rows without a restaurant id are dealt out by date instead.
        restaurant = F.coalesce("camis", F.col("inspection_date").cast("string"))
        candidates = in_gathered_parts(candidates, restaurant, inspection_rows, newest_per_lot)
    assessed = lots.where(F.col("assesstot").isNotNull()).select(
        "bbl", F.col("zipcode").alias("lot_zipcode"), *JOINED_LOT_FIELDS[1:]
    )
    best_lot = first_per_group(assessed, ["bbl"], ascending(JOINED_LOT_FIELDS))
    # One lot per id, so a left join that keeps the marked rows is the
    # semi join; it lets a hot lot id be split like the analysis join.
    marked = best_lot.select("bbl", F.lit(True).alias("_has_lot"))
    matched = left_join_small_side(
        candidates,
        marked,
        "bbl",
        row_bound=lot_row_bound,
        hot=hot_lot_ids,
        spread_by=INSPECTION_FIELDS,
        max_broadcast_rows=max_broadcast_rows,
    ).where(F.col("_has_lot")).drop("_has_lot")
    if lot_row_bound is not None:
        best_lot = broadcast_if_bounded(best_lot, lot_row_bound, max_broadcast_rows)
    newest = first_per_group(matched, ["dba"], order)
    return newest.join(best_lot, on="bbl", how="inner").select(
        *INSPECTION_FIELDS, *JOINED_LOT_FIELDS
    )
