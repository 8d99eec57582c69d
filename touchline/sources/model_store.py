"""Saving and loading fitted models by market name with Spark ML persistence."""

from __future__ import annotations

from pyspark.ml import PipelineModel


def save_models(models: dict[str, PipelineModel], path: str) -> None:
    for name, model in models.items():
        model.write().overwrite().save(f"{path.rstrip('/')}/{name}")


def load_models(path: str, names) -> dict[str, PipelineModel]:
    return {name: PipelineModel.load(f"{path.rstrip('/')}/{name}") for name in names}
