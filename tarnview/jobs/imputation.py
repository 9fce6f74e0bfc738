"""Country imputation for customers with a null country, whose orders are excluded from the sales view."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, when

from tarnview.folders import Folder
from tarnview.operators.area_model import AreaModel

MISSING = "missing"
HOLDOUT = "holdout"
TRAIN = "train"

#: Customers whose id is a multiple of this are held out from training.
HOLDOUT_EVERY = 5

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ImputationResult:
    """The ``row_role`` and ``predicted_country`` of every customer, and the accuracy on the holdout set."""

    predictions: DataFrame
    holdout_accuracy: float | None


def impute_countries(customers_df: DataFrame, model_folder: Folder) -> ImputationResult:
    """Fit and save a model that predicts country from postal code, then reload it and score all customers."""
    role = (
        when(col("country").isNull(), MISSING)
        .when(col("id") % HOLDOUT_EVERY == 0, HOLDOUT)
        .otherwise(TRAIN)
    )
    AreaModel.fit(customers_df.filter(role == TRAIN), "postal_code", "country").save(
        model_folder
    )
    predictions_df = AreaModel.load(model_folder).predict(
        customers_df, "postal_code", "predicted_country"
    )
    is_correct = col("country").eqNullSafe(col("predicted_country"))
    (accuracy,) = (
        predictions_df.filter(role == HOLDOUT)
        .select(avg(is_correct.cast("int")))
        .first()
    )
    log.info("country imputation: holdout accuracy %s", accuracy)
    return ImputationResult(
        predictions_df.select("id", role.alias("row_role"), "predicted_country"),
        accuracy,
    )
