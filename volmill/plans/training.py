"""Train and apply the pooled models, saving their artifacts under ``models``."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volmill.models import har, imputation, regimes
from volmill.sources.scratch import materialize
from volmill.sources.tables import write_table
from volmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def forecast_realized_vol(
    warehouse: Warehouse, rolling: DataFrame, forecast_start: date
) -> DataFrame:
    """Fit the HAR model on the days before ``forecast_start``, save it, and forecast all days from that date onward."""
    examples = materialize(har.har_examples(rolling))
    is_training = F.col("target_date") < forecast_start
    model = har.fit_har(examples.where(is_training))
    write_table(
        model.as_table(warehouse.spark), warehouse.path("models"), "har_coefficients"
    )
    return model.forecast(examples.where(~is_training))


def cluster_regimes(
    warehouse: Warehouse, atm: DataFrame, n_regimes: int = 4
) -> DataFrame:
    """Fit and save the feature scaling and regime centroids, and assign each underlying-day to a regime."""
    features = materialize(regimes.regime_features(atm))
    model = regimes.fit_regimes(features, n_regimes)
    write_table(
        model.as_table(warehouse.spark), warehouse.path("models"), "regime_centres"
    )
    return model.assign(features)


def impute_quotes(warehouse: Warehouse, quotes: DataFrame) -> DataFrame:
    """Save imputed implied volatilities for deduplicated quotes, and report the error on the holdout set."""
    predictions = write_table(
        imputation.impute_missing_iv(quotes), warehouse.path("models"), "imputed_iv"
    )
    errors = write_table(
        imputation.holdout_errors(predictions), warehouse.path("reports"), "imputation"
    )
    log.info(
        "On %d held-out quotes the mean error is %s, against the baseline's %s",
        *errors.first()
    )
    return predictions.drop("baseline_iv")
