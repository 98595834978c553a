"""A risk model that bundles everything needed for scoring: a classifier and its feature layout."""

import uuid
from dataclasses import asdict, dataclass
from enum import StrEnum, auto
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from caretrail.features.layout import FeatureLayout
from caretrail.models.classifiers import (
    AveragedTrees,
    BoostedTrees,
    Classifier,
    LinearModel,
)
from caretrail.sources import filesystem

_CLASSIFIER_TYPES = {
    model_cls.__name__: model_cls
    for model_cls in (AveragedTrees, BoostedTrees, LinearModel)
}
_METADATA_FILE = "model.json"


def get_classifier_path(spark: SparkSession, model_dir: str) -> str:
    """Return the directory containing a saved model's classifier artifacts."""
    metadata = filesystem.read_json(spark, filesystem.join(model_dir, _METADATA_FILE))
    return filesystem.join(model_dir, metadata["folder"])


class ModelInput(StrEnum):
    """The table types a model can be trained on. Their schemas are similar, but the columns differ in meaning."""

    WINDOWS = auto()
    LOOKBACK = auto()
    HISTORY = auto()
    DEMOGRAPHICS = auto()

    @classmethod
    def of(cls, features_df: DataFrame) -> Self:
        """Infer the feature table type (windows, lookback or history) from the DataFrame's columns."""
        if "window_id" in features_df.columns:
            return cls.WINDOWS
        return cls.LOOKBACK if "anchor_date" in features_df.columns else cls.HISTORY


@dataclass(frozen=True)
class RiskModel:
    layout: FeatureLayout
    classifier: Classifier
    reads: ModelInput = ModelInput.WINDOWS

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a risk score, computed independently for each feature row. Supports streaming DataFrames."""
        return self.classifier.with_score(self.layout.vectorize(df), output_col).drop(
            "features"
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the classifier to a new subdirectory, then write the metadata file that points to it.

        Any previously saved model remains intact and loadable until the metadata is written.
        """
        classifier_dir = f"classifier-{uuid.uuid4().hex}"
        metadata = {
            "kind": type(self.classifier).__name__,
            "reads": self.reads,
            "folder": classifier_dir,
            "classifier": self.classifier.save(
                spark, filesystem.join(model_dir, classifier_dir)
            ),
            "layout": asdict(self.layout),
        }
        filesystem.write_json(
            spark, filesystem.join(model_dir, _METADATA_FILE), metadata
        )

    @staticmethod
    def is_saved(spark: SparkSession, model_dir: str) -> bool:
        return filesystem.exists(spark, filesystem.join(model_dir, _METADATA_FILE))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        metadata = filesystem.read_json(
            spark, filesystem.join(model_dir, _METADATA_FILE)
        )
        model_cls = _CLASSIFIER_TYPES[metadata["kind"]]
        path = filesystem.join(model_dir, metadata["folder"])
        classifier = model_cls.load(spark, path, metadata["classifier"])
        return cls(
            FeatureLayout(**metadata["layout"]),
            classifier,
            ModelInput(metadata["reads"]),
        )
