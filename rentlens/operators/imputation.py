"""Imputation of suppressed zone rents.

Within each city and date, log rent is fitted by least squares as a zone effect plus a bedroom
effect. A zone's effect is its mean of (log rent - bedroom effect), so zone effects can be
eliminated, leaving four equations per city whose coefficients are sums over its zones. The fit is
therefore exact, takes one aggregation, and scales to any number of zones per city.
"""

from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    exp,
    explode,
    get,
    lit,
    ln,
    try_divide,
    when,
    zeroifnull,
)

from rentlens.domain import RENT, UNIT_TYPES
from rentlens.functions.markets import first_reported
from rentlens.sources.scratch import prepare_lookup, materialize

_FIT_KEY = ["city", "survey_date"]
_TYPE_INDICES = range(len(UNIT_TYPES))


def impute_suppressed_rents(observations: DataFrame) -> DataFrame:
    """Return an ``estimated_rent`` for each zone, date and bedroom type with a missing rent.

    The estimate is null unless the zone and type are connected in the bipartite graph whose edges
    are published rents. ``zone_cells`` counts the zone's own usable rents.
    """
    zones = materialize(_pivot_zone_rents(observations))
    effects = prepare_lookup(_fit_bedroom_effects(zones))
    missing_rents = zones.withColumn("gap", explode("gaps")).join(effects, _FIT_KEY)

    def get_for_missing_type(prefix: str) -> Column:
        return get(array(*(f"{prefix}_{t}" for t in _TYPE_INDICES)), col("gap"))

    zone_effect = _zone_mean(
        [col(f"log_rent_{t}") - col(f"effect_{t}") for t in _TYPE_INDICES]
    )
    zone_reference_type = coalesce(
        *(when(_has_log_rent(t), col(f"anchor_{t}")) for t in _TYPE_INDICES)
    )
    estimate = when(
        zone_reference_type == get_for_missing_type("anchor"),
        exp(zone_effect + get_for_missing_type("effect")),
    )
    return missing_rents.select(
        *_FIT_KEY,
        "zone",
        get(lit(list(UNIT_TYPES)), col("gap")).alias("bedroom_type"),
        "zone_cells",
        estimate.alias("estimated_rent"),
    )


def _pivot_zone_rents(observations: DataFrame) -> DataFrame:
    """Pivot log rents by type to one row per zone and date; ``gaps`` lists types with null rent."""
    log_rents, missing_types = [], []
    for t, label in enumerate(UNIT_TYPES):
        is_type = col("bedroom_type") == label
        rent = first_reported(when(is_type, col(RENT)))
        log_rents.append(when(rent > 0, ln(rent)).alias(f"log_rent_{t}"))
        missing_types.append(when(bool_or(is_type) & rent.isNull(), t))
    return (
        observations.filter(
            ~col("is_cma_total") & col("bedroom_type").isin(*UNIT_TYPES)
        )
        .groupBy(*_FIT_KEY, "zone")
        .agg(*log_rents, array_compact(array(*missing_types)).alias("gaps"))
        .withColumn(
            "zone_cells",
            reduce(add, (_has_log_rent(t).cast("int") for t in _TYPE_INDICES)),
        )
    )


def _fit_bedroom_effects(zones: DataFrame) -> DataFrame:
    """Fit each type's ``effect`` relative to its reference type (``anchor``), per city and date.

    The normal equations state that for each type t, the sum over s of
    link[s, t] * (effect[t] - effect[s]) equals excess[t]. They are solved by Gaussian elimination.
    Link weights never decrease during elimination, so a weight is exactly zero only when nothing
    connects its two types.
    """
    zone_mean = _zone_mean([col(f"log_rent_{t}") for t in _TYPE_INDICES])
    cell_weight = try_divide(lit(1.0), "zone_cells")
    terms = {f"excess_{t}": col(f"log_rent_{t}") - zone_mean for t in _TYPE_INDICES}
    for s, t in combinations(_TYPE_INDICES, 2):
        terms[f"link_{s}_{t}"] = when(_has_log_rent(s) & _has_log_rent(t), cell_weight)
    system = zones.groupBy(*_FIT_KEY).agg(
        *(zeroifnull(F.sum(term)).alias(name) for name, term in terms.items())
    )

    for t in reversed(_TYPE_INDICES[1:]):
        links = [col(f"link_{s}_{t}") for s in range(t)]
        multipliers = [
            zeroifnull(try_divide(link, reduce(add, links))) for link in links
        ]
        updates = {f"excess_{s}": multipliers[s] * col(f"excess_{t}") for s in range(t)}
        for r, s in combinations(range(t), 2):
            updates[f"link_{r}_{s}"] = multipliers[r] * links[s]
        system = system.withColumns(
            {name: col(name) + delta for name, delta in updates.items()}
        )

    system = system.withColumns({"effect_0": lit(0.0), "anchor_0": lit(0)})
    for t in _TYPE_INDICES[1:]:
        links = [col(f"link_{s}_{t}") for s in range(t)]
        solved_sum = reduce(
            add, (link * col(f"effect_{s}") for s, link in enumerate(links))
        )
        effect = try_divide(col(f"excess_{t}") + solved_sum, reduce(add, links))
        reference_types = [
            when(link > 0, col(f"anchor_{s}")) for s, link in enumerate(links)
        ]
        system = system.withColumns(
            {
                f"effect_{t}": zeroifnull(effect),
                f"anchor_{t}": coalesce(*reference_types, lit(t)),
            }
        )
    return system.select(
        *_FIT_KEY,
        *(f"{prefix}_{t}" for prefix in ("effect", "anchor") for t in _TYPE_INDICES),
    )


def _has_log_rent(type_index: int) -> Column:
    return col(f"log_rent_{type_index}").isNotNull()


def _zone_mean(values_by_type: list[Column]) -> Column:
    return try_divide(reduce(add, map(zeroifnull, values_by_type)), "zone_cells")
