"""A trained duration model bundled with the metadata required for scoring."""

import uuid
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from foldwise.models.dense_trees import TreeEnsemble
from foldwise.models.regressors import load_model
from foldwise.plans.trips.features import (
    DEFAULT_MEAN_DURATION,
    FEATURE_LISTS,
    FillValues,
)
from foldwise.sources.files import list_children, read_records, touch, write_records


@dataclass(frozen=True)
class ModelBundle:
    """A fitted model, its input features and the fill values computed from its training set."""

    model: TreeEnsemble | PipelineModel
    features: tuple[str, ...]
    fill: FillValues

    def save(self, spark: SparkSession, path: str) -> None:
        """Write ``model`` and ``settings`` under ``path``, which must not contain a bundle yet."""
        self.model.save(f"{path}/model")
        settings = FEATURE_LISTS | {"features": self.features} | asdict(self.fill)
        write_records(spark, [settings], f"{path}/settings")

    def deploy(self, spark: SparkSession, path: str) -> None:
        """Deploy this bundle as the active release at ``path``, retaining previous releases.

        The switch is atomic: the bundle is fully written before an empty marker file commits it,
        so a failure at any point leaves either the old or the new release active.
        """
        release_id = f"{len(_list_releases(spark, path)) + 1:06}-{uuid.uuid4().hex}"
        self.save(spark, f"{path}/bundles/{release_id}")
        touch(spark, f"{path}/releases/{release_id}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ModelBundle":
        """Load the latest release at ``path``, falling back to a bundle saved directly there.

        A missing mean duration defaults to 800 seconds.
        """
        if releases := _list_releases(spark, path):
            path = f"{path}/bundles/{releases[-1]}"
        [settings] = read_records(spark, f"{path}/settings")
        fill = FillValues(
            settings.get("mean_duration") or DEFAULT_MEAN_DURATION,
            settings.get("mean_speed"),
        )
        return cls(
            load_model(spark, f"{path}/model"), tuple(settings["features"]), fill
        )


def _list_releases(spark: SparkSession, path: str) -> list[str]:
    return [
        marker.rpartition("/")[2] for marker in list_children(spark, f"{path}/releases")
    ]
