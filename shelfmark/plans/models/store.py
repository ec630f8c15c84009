"""Persistence for trained models, stored alongside the warehouse tables."""

from pyspark.ml import PipelineModel

from shelfmark.sources.editions import VersionedFolder
from shelfmark.sources.warehouse import Warehouse


class ModelStore:
    """Storage for a single model. The previous version is replaced only once the new one is fully written."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._editions = VersionedFolder(
            warehouse.spark, f"{warehouse.location}/models/{name}"
        )

    def save(self, model: PipelineModel) -> None:
        self._editions.replace(model.write().save)

    def load(self) -> PipelineModel:
        return PipelineModel.load(self._editions.folder())
