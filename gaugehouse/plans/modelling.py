"""Jobs that fit a model, save it and publish its predictions. Models are stored as small JSON documents."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame

from gaugehouse.models.linear import LinearModel
from gaugehouse.models.predictors import Predictor
from gaugehouse.models.zones import ZoneModel, build_climate_features, fit_zones
from gaugehouse.session import checkpoint_dataframe
from gaugehouse.sources.pointer import ReleasePointer
from gaugehouse.sources.warehouse import Warehouse

_logger = logging.getLogger(__name__)

CLIMATE_ZONES = "climate_zones"


def train_and_score(
    warehouse: Warehouse, predictor: Predictor, df: DataFrame
) -> DataFrame:
    """Train and save a model, then run `score` with the saved model."""
    _save_model(warehouse, predictor.name, predictor.train(df))
    return score(warehouse, predictor, df)


def score(warehouse: Warehouse, predictor: Predictor, df: DataFrame) -> DataFrame:
    """Score `df` with the saved model, then publish and return `<name>_predictions`.

    `<name>_evaluation` is published in the same release and compares the model's test error with the baseline's.
    """
    model = LinearModel(**_load_model(warehouse, predictor.name))
    predictions_table = f"{predictor.name}_predictions"
    evaluation_table = f"{predictor.name}_evaluation"
    with warehouse.presentation.draft() as draft:
        draft.replace(predictions_table, predictor.predict(model, df))
        draft.replace(
            evaluation_table, predictor.evaluate(model, draft.read(predictions_table))
        )
    _logger.info(
        "%s: %s", predictor.name, draft.read(evaluation_table).first().asDict()
    )
    return draft.read(predictions_table)


def cluster_climates(
    warehouse: Warehouse, facts_df: DataFrame, num_zones: int = 6
) -> DataFrame:
    """Cluster locations, save the centroids and scaling for `assign_zones`, and publish and return `climate_zones`."""
    model, assignments_df = fit_zones(
        checkpoint_dataframe(build_climate_features(facts_df)), num_zones
    )
    _save_model(warehouse, CLIMATE_ZONES, model)
    warehouse.presentation.replace(CLIMATE_ZONES, assignments_df)
    return warehouse.presentation.read(CLIMATE_ZONES)


def assign_zones(warehouse: Warehouse, facts_df: DataFrame) -> DataFrame:
    """Assign each location in `facts_df` to the nearest saved zone, including locations added after clustering."""
    return ZoneModel(**_load_model(warehouse, CLIMATE_ZONES)).assign(
        build_climate_features(facts_df)
    )


def _get_model_pointer(warehouse: Warehouse, name: str) -> ReleasePointer:
    return ReleasePointer(
        warehouse.spark, f"{warehouse.presentation.path}/models/{name}"
    )


def _save_model(
    warehouse: Warehouse, name: str, model: LinearModel | ZoneModel
) -> None:
    pointer = _get_model_pointer(warehouse, name)
    pointer.switch(pointer.latest()[0], asdict(model))


def _load_model(warehouse: Warehouse, name: str) -> dict:
    version, model_params = _get_model_pointer(warehouse, name).latest()
    if not version:
        raise FileNotFoundError(f"No model {name} has been saved in this warehouse.")
    return model_params
