"""Spark ML estimator for the rent model, so it can be trained once, saved and reused."""

from dataclasses import asdict

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from rentlens import schemas
from rentlens.domain import DEFAULT_EDITION, Edition
from rentlens.operators import forecasting
from rentlens.operators.boosting import BoostedModels, BoostingSettings
from rentlens.operators.bootstrap import with_prediction_intervals
from rentlens.operators.forecasting import DEFAULT_SETTINGS, KEY, TYPE_CODE, RentModel
from rentlens.session import run_concurrently
from rentlens.sources.tables import read_table


class _RentParams(Params):
    year = Param(
        Params._dummy(), "year", "year of the current October", TypeConverters.toInt
    )
    folds = Param(
        Params._dummy(),
        "folds",
        "groups of held-out cities, or 0",
        TypeConverters.toInt,
    )
    settings = Param(Params._dummy(), "settings", "the fields of BoostingSettings")

    def _edition(self) -> Edition:
        return Edition(self.getOrDefault(self.year))


class RentForecaster(
    Estimator, _RentParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits the rent model to ``chosen_markets``.

    If ``folds`` is nonzero, it also runs cross-validation grouped by city. The held-out residuals
    are used to compute prediction intervals.
    """

    def __init__(
        self,
        edition: Edition = DEFAULT_EDITION,
        settings: BoostingSettings = DEFAULT_SETTINGS,
        folds: int = 0,
    ):
        super().__init__()
        self._set(year=edition.year, folds=folds, settings=asdict(settings))

    def _fit(self, markets: DataFrame) -> "RentForecastModel":
        edition = self._edition()
        folds = self.getOrDefault(self.folds)
        settings = BoostingSettings(**self.getOrDefault(self.settings))
        types = forecasting.occurring_types(markets)
        training = forecasting.training_frame(
            forecasting.with_type_codes(markets, types), edition
        )
        row_count = _validate_and_count_rows(training)
        if folds:
            cv_result = forecasting.cross_validate(training, edition, settings, folds)
            fitted = cv_result.model
            held_out = cv_result.held_out
        else:
            fitted = RentModel.fit(training, edition, settings)
            held_out = None
        trees = fitted.models and fitted.models.of_all_rows()
        model = RentForecastModel(
            types, trees, row_count, training.select("city").distinct(), held_out
        )
        return self._copyValues(model)


class RentForecastModel(Model, _RentParams, MLReadable, MLWritable):
    """Fitted rent model holding the state needed for inference, without the training data.

    A bedroom type's code is its index in ``types``. ``trees`` is None if there was no training
    data, and ``held_out`` is None if the model was not cross-validated. ``cities`` lists the
    cities in the training set.
    """

    def __init__(
        self,
        types: list[str],
        trees: BoostedModels | None,
        training_rows: int,
        cities: DataFrame,
        held_out: DataFrame | None,
    ):
        super().__init__()
        self.types = types
        self.trees = trees
        self.training_rows = training_rows
        self.cities = cities
        self.held_out = held_out

    def _transform(self, markets: DataFrame) -> DataFrame:
        """Forecast rent for October of ``year`` + 1 for every market with inputs for ``year``.

        ``city_seen`` flags cities in the training set, and a cross-validated model adds 90%
        prediction intervals. An unknown bedroom type raises ``ValueError``. A model without trees
        returns no rows.
        """
        edition = self._edition()
        encoded = forecasting.with_type_codes(markets, self.types)
        scoring = forecasting.scoring_frame(encoded, edition)
        if self.trees:
            _validate_and_count_rows(scoring)
        forecasts = forecasting.predict_next(self.trees, scoring, edition)
        if self.held_out is not None:
            forecasts = with_prediction_intervals(forecasts, self.held_out, KEY)
        training_cities = self.cities.withColumn("city_seen", lit(True))
        return forecasts.join(training_cities, "city", "left").fillna(
            False, ["city_seen"]
        )

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    """Saves settings, type codes and trees in Spark ML ``metadata``, and DataFrames as Parquet."""

    def __init__(self, model: RentForecastModel):
        super().__init__()
        self._model = model

    def saveImpl(self, path: str) -> None:
        model, spark = self._model, self.sparkSession
        extra_metadata = {
            "types": model.types,
            "trainingRows": model.training_rows,
            "trees": model.trees and model.trees.as_lists(),
            "validated": model.held_out is not None,
        }
        writes = [
            lambda: DefaultParamsWriter.saveMetadata(
                model, path, spark, extra_metadata
            ),
            lambda: model.cities.write.parquet(f"{path}/cities"),
        ]
        if model.held_out is not None:
            writes.append(lambda: model.held_out.write.parquet(f"{path}/held_out"))
        run_concurrently(spark, *writes)


class _ModelReader(MLReader):
    def load(self, path: str) -> RentForecastModel:
        spark = self.sparkSession
        class_name = f"{__name__}.{RentForecastModel.__name__}"
        metadata = DefaultParamsReader.loadMetadata(path, spark, class_name)
        is_validated = metadata["validated"]
        model = RentForecastModel(
            metadata["types"],
            metadata["trees"] and BoostedModels.from_lists(metadata["trees"]),
            metadata["trainingRows"],
            read_table(spark, f"{path}/cities", schemas.TRAINING_CITIES),
            (
                read_table(spark, f"{path}/held_out", schemas.HOLDOUT_PREDICTIONS)
                if is_validated
                else None
            ),
        )
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


def _validate_and_count_rows(df: DataFrame) -> int:
    """Return the row count, raising ``ValueError`` if any bedroom type has no code."""
    unknown_type = F.min(when(col(TYPE_CODE) < 0, col("bedroom_type")))
    count, label = df.agg(F.count("*"), unknown_type).first()
    if label is not None:
        raise ValueError(f"The rent model has no code for the bedroom type {label!r}")
    return count
