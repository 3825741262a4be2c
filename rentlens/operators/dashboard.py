"""Dashboard tables: slices, saved filter results, KPIs and leaderboards.

Scores and ranks come from the full feature table and are never recomputed here. Ties are always
broken by name, so results do not depend on input row order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    lit,
    rint,
    row_number,
    struct,
    try_divide,
    when,
)

from rentlens import schemas
from rentlens.domain import (
    BEDROOM_TYPES,
    DEFAULT_EDITION,
    METRICS,
    RENT,
    TOTAL,
    Edition,
)
from rentlens.functions.markets import is_headline
from rentlens.functions.text import percent_label
from rentlens.operators.periods import RENT_GROWTH, first_reported_metrics
from rentlens.operators.ranking import (
    exact_median,
    with_position,
    with_position_in_many_groups,
)
from rentlens.sources.scratch import materialize

# The total across bedroom types has no forecast, so fall back to a single type.
BEDROOM_TYPE_FALLBACKS = {TOTAL: "1 Bedroom"}

_BEDROOM_TYPE_KEY = ["bedroom_type"]


def market_slice(
    features: DataFrame, bedroom_type: str = TOTAL, cities: Sequence[str] | None = None
) -> DataFrame:
    """Filter city-level features by bedroom type and optional ``cities``, sorted by city."""
    filtered = features.filter(
        col("is_cma_total") & (col("bedroom_type") == bedroom_type)
    )
    return _filter_cities(filtered, cities).orderBy("city", "zone")


def forecast_slice(
    forecasts: DataFrame, bedroom_type: str = TOTAL, cities: Sequence[str] | None = None
) -> DataFrame:
    """Filter forecasts by bedroom type (or its fallback) and optional ``cities``."""
    filtered = forecasts.filter(
        col("bedroom_type") == BEDROOM_TYPE_FALLBACKS.get(bedroom_type, bedroom_type)
    )
    return _filter_cities(filtered, cities)


def selected_markets(
    features: DataFrame, filters: DataFrame, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Return the ``market_slice`` for every saved filter, with rows numbered within each filter."""
    selected = _select_markets(features, filters)
    numbered = with_position_in_many_groups(
        selected, ["city", "zone"], within=["filter_id"]
    )
    columns = schemas.features(edition).names
    return numbered.select("filter_id", "position", *columns).drop("is_cma_total")


def selected_forecasts(forecasts: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the ``forecast_slice`` for every saved filter."""
    exploded_filters = _explode_filter_cities(filters).replace(
        BEDROOM_TYPE_FALLBACKS, subset=_BEDROOM_TYPE_KEY
    )
    return exploded_filters.join(forecasts, ["city", "bedroom_type"]).select(
        "filter_id", *forecasts.columns
    )


def market_kpis(features: DataFrame) -> DataFrame:
    """Find each bedroom type's top and bottom cities by rent growth, and top city by tightness."""
    return _aggregate_kpis(features.filter("is_cma_total"), "bedroom_type")


def selection_kpis(features: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute market KPIs for each saved filter, including filters that match no rows."""
    kpis = _aggregate_kpis(_select_markets(features, filters), "filter_id")
    return (
        filters.select("filter_id")
        .join(kpis, "filter_id", "left")
        .fillna(0, ["markets"])
    )


def growth_leaderboard(changes: DataFrame, *, descending: bool = True) -> DataFrame:
    """Rank cities by rent growth per bedroom type, adding a ``rising`` flag and a display label."""
    growth = col(RENT_GROWTH)
    leaderboard = _build_leaderboard(
        changes.filter(growth.isNotNull()), growth, [RENT_GROWTH], descending
    )
    return leaderboard.withColumns(
        {"rising": growth >= 0, "label": percent_label(growth)}
    )


def rent_comparison(wide: DataFrame, edition: Edition = DEFAULT_EDITION) -> DataFrame:
    """List both periods' city rents per bedroom type, highest current rent first (null as 0)."""
    base, current = (period.column(RENT) for period in edition.periods)
    return _build_leaderboard(
        wide, coalesce(current, lit(0.0)), [base, current], descending=True
    )


def tightness_leaderboard(features: DataFrame, *, descending: bool = True) -> DataFrame:
    """Rank cities by market tightness within each bedroom type, excluding null scores."""
    score = col("market_tightness")
    return _build_leaderboard(
        features.filter(score.isNotNull()), score, ["market_tightness"], descending
    )


def rent_by_segment(wide: DataFrame, edition: Edition = DEFAULT_EDITION) -> DataFrame:
    """Rank all pairs of city and individual bedroom type by ascending current rent."""
    rent = edition.current.column(RENT)
    key_cols = ["city", "zone", "bedroom_type"]
    segments = wide.filter(col("is_cma_total") & (col("bedroom_type") != TOTAL))
    order_by = [asc_nulls_last(rent), "city", "bedroom_type", "zone"]
    return with_position(segments.select(*key_cols, rent), order_by).select(
        *key_cols, "position", rent
    )


def forecast_leaderboard(
    forecasts: DataFrame, *, descending: bool = False
) -> DataFrame:
    """Rank forecasts by predicted rent per bedroom type, with error bars in whole dollars."""
    predicted = col("predicted_rent")
    tie_breakers = map(
        asc_nulls_last, ("city", "forecast_date", "lower_ci", "upper_ci")
    )
    order_by = [_sort_order(predicted, descending), *tie_breakers]
    return with_position(forecasts, order_by, _BEDROOM_TYPE_KEY).select(
        "bedroom_type",
        "position",
        "city",
        "forecast_date",
        rint(predicted).alias("rounded_rent"),
        rint(col("upper_ci") - predicted).alias("error_plus"),
        rint(predicted - col("lower_ci")).alias("error_minus"),
    )


def affordability_extremes(
    observations: DataFrame, edition: Edition = DEFAULT_EDITION, count: int = 10
) -> DataFrame:
    """Compare each bedroom type's lowest and highest current city rents with its median."""
    is_current_total = col("is_cma_total") & (
        col("survey_date") == edition.current.date
    )
    with_rent = observations.filter(is_current_total & col(RENT).isNotNull())
    key_cols = ["bedroom_type", "city"]
    rents = materialize(
        first_reported_metrics(with_rent, key_cols).select(*key_cols, RENT)
    )

    def select_top_n(label: str, order_by: Column) -> DataFrame:
        # Filtering on row_number lets Spark keep only each task's top N rows before the shuffle.
        position = row_number().over(
            Window.partitionBy(_BEDROOM_TYPE_KEY).orderBy(order_by, "city")
        )
        numbered = rents.withColumns({"side": lit(label), "position": position})
        return numbered.filter(col("position") <= count)

    extremes = select_top_n("cheapest", asc(RENT)).unionByName(
        select_top_n("dearest", desc(RENT))
    )
    return extremes.join(
        exact_median(rents, col(RENT), _BEDROOM_TYPE_KEY), _BEDROOM_TYPE_KEY
    ).select(
        "bedroom_type",
        "side",
        "position",
        "city",
        RENT,
        col("median").alias("median_rent"),
        try_divide(RENT, "median").alias("rent_to_median"),
    )


def headline_history(observations: DataFrame) -> DataFrame:
    """Return all headline observations, including duplicates, numbered in city and date order."""
    columns = ["city", "survey_date", *METRICS]
    headlines = observations.filter(is_headline()).select("obs_id", *columns)
    numbered = with_position(headlines, ["city", "survey_date", "obs_id"])
    return numbered.select("obs_id", "position", *columns)


def dimension_values(observations: DataFrame) -> DataFrame:
    """Return the city, date and bedroom type filter options with their display order."""
    as_strings = observations.select("city", col("survey_date").cast("string"))
    distinct_values = as_strings.unpivot(
        [], as_strings.columns, "dimension", "value"
    ).distinct()
    bedroom_types = observations.sparkSession.tvf.posexplode(
        lit(list(BEDROOM_TYPES))
    ).select(
        lit("bedroom_type").alias("dimension"),
        col("col").alias("value"),
        (col("pos") + 1).alias("position"),
    )
    return with_position(distinct_values, ["value"], within=["dimension"]).unionByName(
        bedroom_types
    )


def _filter_cities(df: DataFrame, cities: Sequence[str] | None) -> DataFrame:
    return df if cities is None else df.filter(col("city").isin(list(cities)))


def _explode_filter_cities(filters: DataFrame) -> DataFrame:
    """Explode each saved filter into one row per distinct city."""
    return filters.select(
        "filter_id",
        coalesce("bedroom_type", lit(TOTAL)).alias("bedroom_type"),
        explode(array_distinct("city_names")).alias("city"),
    )


def _select_markets(features: DataFrame, filters: DataFrame) -> DataFrame:
    return _explode_filter_cities(filters).join(
        features.filter("is_cma_total"), ["city", "bedroom_type"]
    )


def _aggregate_kpis(markets: DataFrame, group_col: str) -> DataFrame:
    def aggregate_extreme(
        column: str, sign: int, city_alias: str, value_alias: str
    ) -> list[Column]:
        value = col(column)
        sort_key = struct((value * -sign).alias("order"), "city", value.alias("value"))
        extreme = F.min(when(value.isNotNull(), sort_key))
        return [extreme["city"].alias(city_alias), extreme["value"].alias(value_alias)]

    return markets.groupBy(group_col).agg(
        F.count("*").alias("markets"),
        *aggregate_extreme(RENT_GROWTH, +1, "top_growth_city", "top_growth_pct"),
        *aggregate_extreme(RENT_GROWTH, -1, "bottom_growth_city", "bottom_growth_pct"),
        *aggregate_extreme("market_tightness", +1, "tightest_city", "tightest_score"),
    )


def _build_leaderboard(
    markets: DataFrame, sort_key: Column, display_cols: Sequence[str], descending: bool
) -> DataFrame:
    key_cols = ["bedroom_type", "city", "zone"]
    totals = markets.filter("is_cma_total").select(*key_cols, *display_cols)
    numbered = with_position(
        totals, [_sort_order(sort_key, descending), "city", "zone"], _BEDROOM_TYPE_KEY
    )
    return numbered.select(*key_cols, "position", *display_cols)


def _sort_order(sort_key: Column, descending: bool) -> Column:
    return sort_key.desc_nulls_last() if descending else sort_key.asc_nulls_last()
