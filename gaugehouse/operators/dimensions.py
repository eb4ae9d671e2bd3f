"""The three dimensions of the star schema and surrogate key assignment for new members."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.dates import date_key
from gaugehouse.operators.lookup import lookup_join
from gaugehouse.operators.ordered import with_row_number
from gaugehouse.schemas import CONDITIONS, LOCATIONS
from gaugehouse.session import checkpoint_dataframe


@dataclass(frozen=True)
class Dimension:
    """A dimension table that maps each distinct combination of `attributes` to a surrogate `key`.

    If `nulls_match` is set, attributes are compared with null-safe equality. Otherwise, a report with
    a null attribute matches no member and gets a null key.
    """

    table: str
    key: str
    attributes: tuple[str, ...]
    nulls_match: bool

    @property
    def _member(self) -> Column:
        # Struct comparison treats null fields as equal.
        return F.struct(*self.attributes).alias("member")

    def member_counts(self, reports_df: DataFrame) -> DataFrame:
        """Return each member referenced by the reports, with its row count as `staged_rows`."""
        eligible_df = (
            reports_df
            if self.nulls_match
            else reports_df.dropna(subset=self.attributes)
        )
        return eligible_df.groupBy(*self.attributes).agg(
            F.count("*").alias("staged_rows")
        )

    def new_members(
        self, reports_df: DataFrame, dim_df: DataFrame | None, max_reserved_key: int = 0
    ) -> DataFrame:
        """Build rows for reported members missing from `dim_df`, assigning keys in attribute order.

        New keys are greater than both `max_reserved_key` and every existing key.
        """
        members_df = self.member_counts(reports_df).select(self._member)
        if dim_df is not None:
            members_df = members_df.join(
                dim_df.select(self._member).distinct(), "member", "left_anti"
            )
            max_reserved_key = max(max_reserved_key, self.highest_key(dim_df))
        keyed_df = with_row_number(
            members_df.select("member.*"),
            self.attributes,
            self.key,
            start=max_reserved_key + 1,
        )
        return keyed_df.select(self.key, *self.attributes)

    def highest_key(self, df: DataFrame) -> int:
        """Return the maximum key in the given dimension or fact rows, or 0 if there is no positive key."""
        return df.agg(F.greatest(F.max(self.key), F.lit(0))).first()[0]

    def orphan_keys(self, facts_df: DataFrame, dim_df: DataFrame) -> DataFrame:
        """Return the distinct non-null foreign keys in `facts_df` that are missing from `dim_df`."""
        return (
            facts_df.groupBy(self.key)
            .count()
            .dropna()
            .join(dim_df, self.key, "left_anti")
            .select(self.key)
        )

    def with_key(self, reports_df: DataFrame, dim_df: DataFrame) -> DataFrame:
        """Add each report's surrogate key, using the smallest if a member has several."""
        keys_df = dim_df.groupBy(*self.attributes).agg(F.min(self.key).alias(self.key))
        return lookup_join(reports_df, keys_df, self.attributes, self.nulls_match)

    def with_attributes(self, facts_df: DataFrame, dim_df: DataFrame) -> DataFrame:
        """Add the dimension attributes to each fact. They are null for a null or unknown key."""
        return lookup_join(
            facts_df, dim_df.select(self.key, *self.attributes), [self.key]
        )

    def load_report(
        self, before_df: DataFrame, after_df: DataFrame, reports_df: DataFrame
    ) -> DataFrame:
        """Return each post-load row with its pre-load `stored_key` (null if inserted) and `staged_rows` count."""
        stored_keys_df = before_df.select(self.key, F.col(self.key).alias("stored_key"))
        counts_df = lookup_join(
            after_df,
            checkpoint_dataframe(self.member_counts(reports_df)),
            self.attributes,
            self.nulls_match,
        )
        return counts_df.join(stored_keys_df, self.key, "left").select(
            self.key,
            *self.attributes,
            "stored_key",
            F.coalesce("staged_rows", F.lit(0)).alias("staged_rows")
        )


LOCATION = Dimension(LOCATIONS, "location_key", ("location",), nulls_match=False)
CONDITION = Dimension(
    CONDITIONS, "condition_key", ("wind_gust_dir", "rain_tomorrow"), nulls_match=True
)


def find_location_aliases(locations_df: DataFrame) -> DataFrame:
    """Map each duplicate location's `location_key` to `place_key`, the smallest key with the same name."""
    min_keys_df = locations_df.groupBy("location").agg(
        F.min("location_key").alias("place_key")
    )
    aliases_df = lookup_join(locations_df, min_keys_df, ["location"]).filter(
        F.col("place_key") < F.col("location_key")
    )
    return checkpoint_dataframe(aliases_df.select("location_key", "place_key"))


def build_new_date_rows(reports_df: DataFrame, dim_df: DataFrame | None) -> DataFrame:
    """Build date dimension rows for reported dates that are missing from `dim_df`."""
    dates_df = reports_df.select("obs_date").distinct().dropna()
    if dim_df is not None:
        dates_df = dates_df.join(dim_df, "obs_date", "left_anti")
    return dates_df.select(date_key(F.col("obs_date")).alias("date_key"), "obs_date")


def build_contiguous_calendar(dim_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Build a date dimension with one row per day from the earliest to the latest stored or reported date."""
    epoch_day = F.unix_date("obs_date")
    first, last = (
        dim_df.select("obs_date")
        .union(reports_df.select("obs_date"))
        .agg(F.min(epoch_day), F.max(epoch_day))
        .first()
    )
    days_df = (
        dim_df.sparkSession.range(0)
        if first is None
        else dim_df.sparkSession.range(first, last + 1)
    )
    obs_date = F.date_from_unix_date(F.col("id").cast("int"))
    # Dates end at the year 9999, so the calendar always fits in one small file.
    return days_df.select(
        date_key(obs_date).alias("date_key"), obs_date.alias("obs_date")
    ).coalesce(1)


def build_calendar_load_report(
    before_df: DataFrame, after_df: DataFrame, reports_df: DataFrame
) -> DataFrame:
    """Return each date of a repaired calendar with its pre-repair `stored_rows` and its `staged_rows` counts."""
    counts_df = after_df
    for name, df in {"stored_rows": before_df, "staged_rows": reports_df}.items():
        counts_df = counts_df.join(
            df.groupBy("obs_date").agg(F.count("*").alias(name)), "obs_date", "left"
        )
    return counts_df.select(
        "date_key", "obs_date", "stored_rows", "staged_rows"
    ).fillna(0)
