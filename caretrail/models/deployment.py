"""Load a saved model of any type and build its input from a new input folder."""

from pyspark.sql import DataFrame, SparkSession

from caretrail.features.builder import LABEL
from caretrail.features.cohorts import build_cohort, build_cohort_demographics
from caretrail.features.scopes import get_last_visits
from caretrail.features.standard import history_table, lookback_table, window_table
from caretrail.models.baseline import BaselineModel
from caretrail.models.risk import ModelInput, RiskModel
from caretrail.schema import DEATH, PERSON, VISIT
from caretrail.sources.tables import InputFolder

_FEATURE_TABLE_BUILDERS = {
    ModelInput.WINDOWS: window_table,
    ModelInput.LOOKBACK: lookback_table,
    ModelInput.HISTORY: history_table,
}

type SavedModel = RiskModel | BaselineModel


def load_model(spark: SparkSession, model_dir: str) -> SavedModel:
    """Load the model saved in `model_dir` by any training job."""
    model = RiskModel.load(spark, model_dir)
    return (
        BaselineModel.load(spark, model_dir)
        if model.reads == ModelInput.DEMOGRAPHICS
        else model
    )


def build_model_input(
    model: SavedModel, tables: InputFolder, labelled: bool
) -> DataFrame:
    """Build the type of feature table the model was trained on. The death table is read only if `labelled`.

    No allow-list is needed because the model selects only the codes it was trained on.
    """
    if model.reads in _FEATURE_TABLE_BUILDERS:
        return _FEATURE_TABLE_BUILDERS[model.reads](
            tables, labelled=labelled, allow_list=None
        )
    visits = tables[VISIT.name]
    if labelled:
        cohort = build_cohort(visits, tables[DEATH.name]).withColumnRenamed(
            "death", LABEL
        )
    else:
        cohort = get_last_visits(visits, "prediction_date")
    return build_cohort_demographics(cohort, tables[PERSON.name])
