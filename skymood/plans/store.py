"""Saved models shared between jobs.

Jobs that score posts load the emoticon sentiment model and jobs that score
observations load the weather regressor. Both live under the checkpoint root,
one folder per input folder; a job trains and saves the model first when it
is not there yet.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from skymood.models.sentiment import model_exists
from skymood.session import folder_key, work_path

MODEL_VERSION = "v1"
# Loaded models by (application id, path), so that each application reads a
# model once; training again replaces it here too.
_LOADED: dict[tuple[str, str], PipelineModel] = {}


def model_path(spark: SparkSession, name: str, folder: str) -> str:
    """Folder of a named model for an input folder, under the checkpoint root."""
    return work_path(spark, "models", f"{name}-{MODEL_VERSION}-{folder_key(folder)}")


def load_or_train(spark: SparkSession, name: str, folder: str, train) -> PipelineModel:
    """Load the saved model, or fit one with ``train(spark, folder)``, save it
    and use the fitted model directly."""
    path = model_path(spark, name, folder)
    key = (spark.sparkContext.applicationId, path)
    if key not in _LOADED:
        if model_exists(spark, path):
            _LOADED[key] = PipelineModel.load(path)
        else:
            save_trained(spark, name, folder, train(spark, folder))
    return _LOADED[key]


def save_trained(spark: SparkSession, name: str, folder: str, model: PipelineModel) -> None:
    """Save a newly trained model; jobs of this application score with it from now on."""
    path = model_path(spark, name, folder)
    model.write().overwrite().save(path)
    _LOADED[spark.sparkContext.applicationId, path] = model
