"""Model registry that stores model versions and tracks the active one."""

from dataclasses import asdict
from typing import Any
from uuid import uuid4

from pyspark.ml import PipelineModel

from headgate.ml.examples import LabelCounts
from headgate.ml.model import ChurnModel
from headgate.storage.files import Journal
from headgate.storage.warehouse import Warehouse

MODEL_NAME = "churn_prediction_v2"


class ModelRegistry:
    """Versioned model store. A version is registered only once fully saved, and is active only once promoted."""

    def __init__(self, warehouse: Warehouse, name: str = MODEL_NAME):
        self.name = name
        self._spark = warehouse.spark
        self._location = f"{warehouse.root}/models/{name}"
        self._versions = Journal(self._spark, f"{self._location}/_versions")
        self._promotions = Journal(self._spark, f"{self._location}/_promotions")

    def save(self, model: ChurnModel, **metrics: Any) -> int:
        """Save a new version and return its number. The active version does not change."""
        model_dir = None
        if model.pipeline is not None:
            model_dir = uuid4().hex
            model.pipeline.write().session(self._spark).save(
                f"{self._location}/{model_dir}"
            )
        return self._versions.append(
            {
                "folder": model_dir,
                "trained_on": asdict(model.trained_on),
                "metrics": metrics,
            }
        )

    def promote(self, version: int) -> None:
        """Make `version` the active version. Promote an older version to roll back."""
        self._entry(version)
        self._promotions.append({"version": version})

    def in_use(self) -> int | None:
        num_promotions = self._promotions.length()
        return (
            self._promotions.entry(num_promotions)["version"]
            if num_promotions
            else None
        )

    def load(self, version: int | None = None) -> ChurnModel:
        """Load a saved version, defaulting to the active one."""
        entry = self._entry(self.in_use() if version is None else version)
        model_dir = entry["folder"]
        pipeline = (
            PipelineModel.read()
            .session(self._spark)
            .load(f"{self._location}/{model_dir}")
            if model_dir
            else None
        )
        return ChurnModel(pipeline, LabelCounts(**entry["trained_on"]))

    def has_learned(self, version: int) -> bool:
        """Return whether `version` was trained on both classes rather than being a constant fallback."""
        return LabelCounts(**self._entry(version)["trained_on"]).has_both

    def metrics(self, version: int) -> dict[str, Any]:
        return self._entry(version)["metrics"]

    def _entry(self, version: int | None) -> dict[str, Any]:
        if version is None or not 1 <= version <= self._versions.length():
            raise LookupError(
                f"{self.name} has no version {'in use' if version is None else version}"
            )
        return self._versions.entry(version)
