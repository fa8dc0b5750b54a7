"""Clean and audit the raw string columns of the weekly CSV file.

Values may contain spreadsheet formatting. Theoretical win determines who gets a bonus, so a line
with an unparseable value is rejected rather than defaulted to 0. Days played are parsed leniently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playworth.functions.numbers import fill_missing, ratio_or_zero
from playworth.functions.text import (
    empty_to_null,
    is_missing,
    parse_amount,
    parse_date,
    parse_number,
)
from playworth.operators.joins import union_by_name
from playworth.sources.schemas import WEEKLY_COLUMNS

TEXT_COLUMNS = ("ggpass_id", "cid", "nickname", "brand_id", "site_id", "top_category")

# Segmentation does not use stakes or revenue, so these columns are optional in the input file.
UNUSED_COLUMNS = ("bet", "ggr")


def clean_lines(raw_lines: DataFrame) -> DataFrame:
    """Drop malformed lines, parse the rest and apply :func:`normalise_weekly_rows`.

    Missing numbers become 0 and invalid weeks become null.
    """
    parsed_cols = {
        "game_week": parse_date(F.col("game_week")),
        "theo_win": parse_amount(F.col("theo_win")),
        "days_played": fill_missing(parse_number(F.col("days_played"))),
    }
    return normalise_weekly_rows(
        raw_lines.where(~_is_malformed()).withColumns(parsed_cols)
    )


def normalise_weekly_rows(weekly: DataFrame) -> DataFrame:
    """Drop unused columns from typed weekly rows and add ``adt``, theoretical win per day played.

    Empty strings become null, as they would in a CSV round trip.
    """
    text_cols = {name: empty_to_null(F.col(name)) for name in TEXT_COLUMNS}
    adt = ratio_or_zero(F.col("theo_win"), F.col("days_played"))
    return weekly.drop(*UNUSED_COLUMNS).withColumns({**text_cols, "adt": adt})


def get_rejected_lines(raw_lines: DataFrame) -> DataFrame:
    """Return the lines rejected by :func:`clean_lines`, unchanged."""
    return raw_lines.where(_is_malformed())


def audit_lines(raw_lines: DataFrame) -> DataFrame:
    """Run data quality checks and return one row per line and ``problem``.

    ``cell`` holds the offending value. Clean lines produce no rows.
    """
    days = parse_number(F.col("days_played"))
    checks = [
        ("theo_missing", "theo_win", is_missing(F.col("theo_win"))),
        ("theo_unreadable", "theo_win", _is_malformed()),
        ("days_unreadable", "days_played", days.isNull()),
        ("days_out_of_range", "days_played", ~days.between(1, 7)),
        ("no_user", "ggpass_id", empty_to_null(F.col("ggpass_id")).isNull()),
        ("bad_week", "game_week", parse_date(F.col("game_week")).isNull()),
    ]
    check_results = [
        F.struct(
            F.when(condition, problem).alias("problem"), F.col(column).alias("cell")
        )
        for problem, column, condition in checks
    ]
    violations = raw_lines.select("line_no", F.inline(F.array(*check_results))).where(
        F.isnotnull("problem")
    )
    # Join on the line number rather than the values to avoid skew from heavily duplicated lines.
    first_occurrences = raw_lines.groupBy(*WEEKLY_COLUMNS).agg(
        F.min("line_no").alias("line_no")
    )
    duplicates = raw_lines.select("line_no").join(
        first_occurrences, "line_no", "left_anti"
    )
    return union_by_name(
        [violations, duplicates.withColumn("problem", F.lit("repeated"))]
    )


def _is_malformed() -> Column:
    return parse_amount(F.col("theo_win")).isNull()
