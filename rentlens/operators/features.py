"""The feature table: period values and changes, plus scores and ranks that compare markets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, desc, lit, min_by, when

from rentlens.domain import DEFAULT_EDITION, MARKET_KEY, RENT, VACANCY, Edition
from rentlens.functions.markets import is_headline
from rentlens.operators import periods
from rentlens.operators.periods import RENT_GROWTH
from rentlens.operators.ranking import Ranking, with_ranks
from rentlens.session import run_concurrently
from rentlens.sources.scratch import prepare_lookup, materialize


def is_scorable(edition: Edition = DEFAULT_EDITION) -> Column:
    """Check that a market has both tightness score inputs: current vacancy and rent growth."""
    return (
        col(edition.current.column(VACANCY)).isNotNull() & col(RENT_GROWTH).isNotNull()
    )


def tightness_score(
    vacancy_rank: Column,
    growth_rank: Column,
    n: Column,
    *,
    growth_tightens: bool = False
) -> Column:
    """Combine a market's vacancy and growth ranks among ``n`` markets into a score in (0, 1].

    Rank 1 is the lowest vacancy and the fastest rent growth. Low vacancy always raises the
    score. The established formula uses the growth rank without inverting it, so fast growth
    *lowers* the score; with ``growth_tightens``, fast growth raises it, as "tightness" suggests.
    """
    growth_term = n + 1 - growth_rank if growth_tightens else growth_rank
    return ((n + 1 - vacancy_rank) + growth_term) / (2 * n)


def tightness_variants(
    changes: DataFrame, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Return each scorable market's two average ranks and both tightness score variants."""
    vacancy = edition.current.column(VACANCY)
    inputs = changes.filter(is_scorable(edition)).select(
        *MARKET_KEY, vacancy, RENT_GROWTH
    )
    return _with_average_ranks(materialize(inputs), edition).select(
        *MARKET_KEY,
        "vacancy_position",
        "growth_position",
        _tightness_from_ranks(growth_tightens=False).alias("market_tightness"),
        _tightness_from_ranks(growth_tightens=True).alias("documented_tightness"),
    )


def with_market_tightness(
    changes: DataFrame,
    edition: Edition = DEFAULT_EDITION,
    *,
    growth_tightens: bool = False
) -> DataFrame:
    """Add ``market_tightness``, ranking zones, city totals and all bedroom types together.

    Markets with a missing input get a null score. They bypass the rank joins to avoid skew on
    the null join key.
    """
    scored = _with_average_ranks(changes.filter(is_scorable(edition)), edition).select(
        *changes.columns,
        _tightness_from_ranks(growth_tightens).alias("market_tightness"),
    )
    return scored.unionByName(
        changes.filter(~is_scorable(edition)), allowMissingColumns=True
    )


def city_ranks(changes: DataFrame, edition: Edition = DEFAULT_EDITION) -> DataFrame:
    """Return one row of three ranks per city that has a headline row, ranking nulls last.

    Rank 1 is the fastest rent growth, the lowest vacancy and the fastest growth in units. A city
    with several total labels is ranked once for each and keeps the ranks of the first label.
    """
    rankings = {
        "rent_growth_rank": Ranking(col(RENT_GROWTH), descending=True),
        "vacancy_rank": Ranking(col(edition.current.column(VACANCY))),
        "universe_growth_rank": Ranking(
            col("rental_universe_yoy_pct"), descending=True
        ),
    }
    ranked = with_ranks(changes.filter(is_headline()), rankings)
    return ranked.groupBy("city").agg(
        *(min_by(name, "zone").alias(name) for name in rankings)
    )


def with_features(
    wide: DataFrame,
    edition: Edition = DEFAULT_EDITION,
    *,
    growth_tightens: bool = False
) -> DataFrame:
    """Add year-over-year changes, tightness and city ranks to every row of period values."""
    changes = _materialize_changes(wide, edition)
    scored, ranks = run_concurrently(
        wide.sparkSession,
        lambda: with_market_tightness(
            changes, edition, growth_tightens=growth_tightens
        ),
        lambda: prepare_lookup(city_ranks(changes, edition)),
    )
    return scored.join(ranks, "city", "left")


def build_feature_table(
    observations: DataFrame,
    edition: Edition = DEFAULT_EDITION,
    *,
    growth_tightens: bool = False
) -> DataFrame:
    """Build the twenty-column feature table, with one row per market.

    Scores and ranks are computed over the whole table, so filter the result, not the observations.
    """
    wide = periods.pivot_periods(observations, edition)
    return with_features(wide, edition, growth_tightens=growth_tightens)


def build_city_features(
    observations: DataFrame, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Build only the city-total rows of ``build_feature_table``, at less cost than a full build."""
    return with_features(_prune_zone_values(observations, edition), edition).filter(
        "is_cma_total"
    )


def build_city_scores(
    observations: DataFrame, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Build the changes and scores of ``build_city_features``, without the three rank columns."""
    changes = _materialize_changes(_prune_zone_values(observations, edition), edition)
    return with_market_tightness(changes, edition).filter("is_cma_total")


def merge_observations(
    existing: DataFrame | None,
    observations: DataFrame,
    edition: Edition = DEFAULT_EDITION,
) -> DataFrame:
    """Upsert observations into a previous result of this function (None for the initial load).

    The result matches ``build_feature_table`` over all observations so far, without rereading
    earlier batches. It also includes each period value's source id, and ``change``: whether the
    market was ``inserted``, had a period value ``updated``, or was unchanged (``kept``).
    """
    rows = periods.period_values(observations, edition).withColumn(
        "was_stored", lit(False)
    )
    if existing is not None:
        rows = rows.unionByName(
            existing.withColumn("was_stored", lit(True)).select(*rows.columns)
        )
    previous_values = array(
        *(F.max(when(col("was_stored"), col(name))) for name in edition.value_columns)
    )
    merged = rows.groupBy(*MARKET_KEY).agg(
        *periods.first_period_values(edition),
        when(bool_or("was_stored"), previous_values).alias("before"),
    )
    change_type = (
        when(col("before").isNull(), "inserted")
        .when(col("before") == array(*edition.value_columns), "kept")
        .otherwise("updated")
    )
    return with_features(
        merged.withColumn("change", change_type).drop("before"), edition
    )


def sort_for_storage(features: DataFrame) -> DataFrame:
    """Sort city totals first, so queries that filter on them can skip the zone row groups."""
    return features.orderBy(desc("is_cma_total"), "city", "bedroom_type", "zone")


def _prune_zone_values(observations: DataFrame, edition: Edition) -> DataFrame:
    """Pivot periods and null out non-ranking columns on zone rows, which only affect ranks."""
    wide = periods.pivot_periods(observations, edition)
    ranking_cols = [
        edition.current.column(VACANCY),
        *(period.column(RENT) for period in edition.periods),
    ]
    other_cols = wide.drop("is_cma_total", *ranking_cols).columns
    return wide.withColumns(
        {name: when(col("is_cma_total"), col(name)) for name in other_cols}
    )


def _materialize_changes(wide: DataFrame, edition: Edition) -> DataFrame:
    """Materialize period values and add year-over-year changes.

    Partitions by ``is_cma_total`` because most consumers read only the few city-total rows.
    """
    return periods.with_yearly_changes(
        materialize(wide, partition_by=["is_cma_total"]), edition
    )


def _with_average_ranks(scorable: DataFrame, edition: Edition) -> DataFrame:
    """Add average ranks for rent growth and vacancy, and the number of markets ranked."""
    rankings = {
        "growth_position": Ranking(col(RENT_GROWTH), descending=True),
        "vacancy_position": Ranking(col(edition.current.column(VACANCY))),
    }
    return with_ranks(scorable, rankings, ties="average", size_column="markets_ranked")


def _tightness_from_ranks(growth_tightens: bool) -> Column:
    score_inputs = map(col, ("vacancy_position", "growth_position", "markets_ranked"))
    return tightness_score(*score_inputs, growth_tightens=growth_tightens)
