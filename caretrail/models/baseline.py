"""Baselines for clinical models: an age-only score and a logistic regression on age, gender and race."""

from dataclasses import asdict, dataclass
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.concurrency import map_concurrently
from caretrail.features.builder import earliest_deaths
from caretrail.features.cohorts import DEMOGRAPHIC_FLAGS, MinMaxScaling
from caretrail.features.layout import FeatureLayout
from caretrail.frames import Tables, create_local_df
from caretrail.functions.dates import outcome_label
from caretrail.functions.numbers import clip
from caretrail.models.logistic import Logistic
from caretrail.models.risk import ModelInput, RiskModel
from caretrail.models.training import ClassCounts, TrainingSet
from caretrail.operators.joins import salted_join
from caretrail.operators.metrics import MIN_PROBABILITY, compute_log_loss
from caretrail.operators.sampling import with_folds
from caretrail.schema import DEATH, PERSON, VISIT
from caretrail.sources import filesystem
from caretrail.sources.workspace import staged

# Ten log-spaced values of c from 1e-4 to 1e4. For n rows, the penalty is 1 / (c * n).
INVERSE_REG_STRENGTHS = tuple(10 ** (-4 + 8 * step / 9) for step in range(10))

SCALED_AGE_LAYOUT = FeatureLayout(["scaled_age", *DEMOGRAPHIC_FLAGS], {}, [])
CALENDAR_AGE_LAYOUT = FeatureLayout(["old", *DEMOGRAPHIC_FLAGS], {}, [])

# The age, about 127 years, at which the age score reaches 1.
FULL_RISK_SECONDS = 4_000_000_000

_METADATA_FILE = "baseline.json"


def score_visits_by_age(tables: Tables) -> DataFrame:
    """Score each visit by the person's age and label it by whether death followed within the outcome window.

    Visits with no start date or no known birth date are excluded.
    """
    births = (
        tables[PERSON.name]
        .where("birth_datetime IS NOT NULL")
        .select("person_id", "birth_datetime")
    )
    person_dates = births.join(earliest_deaths(tables[DEATH.name]), "person_id", "left")
    dated_visits = tables[VISIT.name].where("visit_start_date IS NOT NULL")
    visits = salted_join(dated_visits, person_dates, "person_id", "inner")
    age_seconds = F.expr(
        "bigint(CAST(visit_start_datetime - birth_datetime AS INTERVAL SECOND))"
    )
    return visits.select(
        "person_id",
        F.year("visit_start_date").alias("year"),
        F.col("care_site_id").alias("care_site"),
        outcome_label("visit_start_date", "death_date").alias("label"),
        clip(age_seconds / FULL_RISK_SECONDS, 0.0, 1.0).alias("score"),
    )


def _collapse_duplicate_examples(
    examples: DataFrame, layout: FeatureLayout
) -> TrainingSet:
    """Collapse examples with identical predictors, label and fold into one row with a `copies` count.

    Age and flags have few distinct combinations, so the cost of a solver pass is independent of population size.
    """
    group_keys = [
        *layout.numeric,
        *[name for name in ("label", "fold") if name in examples.columns],
    ]
    return TrainingSet.of(
        staged(examples.groupBy(*group_keys).agg(F.count("*").alias("copies"))), layout
    )


@dataclass(frozen=True)
class BaselineModel:
    """A cross-validated model on the output of `build_cohort_demographics`, with its training age range."""

    age_range: MinMaxScaling
    penalty: float
    model: RiskModel

    reads: ClassVar[ModelInput] = ModelInput.DEMOGRAPHICS

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        age_range = MinMaxScaling.fit(examples, "age")
        scaled = with_folds(examples).withColumn("scaled_age", age_range.scale("age"))
        training_set = _collapse_duplicate_examples(scaled, SCALED_AGE_LAYOUT)
        row_count = max(examples.count(), 1)
        penalties = [1 / (c * row_count) for c in INVERSE_REG_STRENGTHS]
        best_solver = Logistic(standardize=False).with_best_penalty(
            training_set, penalties
        )
        return cls(
            age_range,
            best_solver.penalty,
            RiskModel(training_set.layout, best_solver.fit(training_set), cls.reads),
        )

    def score(self, demographics: DataFrame) -> DataFrame:
        """Add `score`, strictly between 0 and 1."""
        scored = self.model.score(
            demographics.withColumn("scaled_age", self.age_range.scale("age"))
        )
        return scored.withColumn(
            "score", clip(F.col("score"), MIN_PROBABILITY, 1 - MIN_PROBABILITY)
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        metadata = {"age_range": asdict(self.age_range), "penalty": self.penalty}
        filesystem.write_json(
            spark, filesystem.join(model_dir, _METADATA_FILE), metadata
        )
        self.model.save(spark, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        metadata = filesystem.read_json(
            spark, filesystem.join(model_dir, _METADATA_FILE)
        )
        return cls(
            MinMaxScaling(**metadata["age_range"]),
            metadata["penalty"],
            RiskModel.load(spark, model_dir),
        )


def fit_feature_row_baseline(examples: DataFrame) -> RiskModel:
    """Fit the baseline with c = 1 on feature table rows. Apply `with_demographic_flags` to them first."""
    training_set = _collapse_duplicate_examples(examples, CALENDAR_AGE_LAYOUT)
    solver = Logistic(penalty=1 / max(examples.count(), 1))
    return RiskModel(
        training_set.layout, solver.fit(training_set), ModelInput.of(examples)
    )


def fit_regularization_path(examples: DataFrame) -> DataFrame:
    """Fit on `scaled_age` and the flags to convergence for each value in `INVERSE_REG_STRENGTHS`.

    Returns one row per fit with its objective and coefficients, or no rows unless both classes are present.
    """
    counts = ClassCounts.of(examples)
    training_set = _collapse_duplicate_examples(examples, SCALED_AGE_LAYOUT).shared_by(
        len(INVERSE_REG_STRENGTHS)
    )

    def fit_step(step: int) -> tuple:
        c = INVERSE_REG_STRENGTHS[step]
        solver = Logistic(
            1 / (c * counts.rows),
            standardize=False,
            max_iterations=1000,
            tolerance=1e-9,
        )
        model = solver.fit(training_set)
        loss = compute_log_loss(
            model.with_score(training_set.vectors), copies="copies"
        ).first()[0]
        objective = loss + solver.penalty / 2 * sum(
            weight**2 for weight in model.weights
        )
        return step, c, objective, model.intercept, model.weights

    steps = range(len(INVERSE_REG_STRENGTHS)) if counts.has_both else ()
    schema = (
        "step int, c double, objective double, intercept double, weights array<double>"
    )
    return create_local_df(
        examples.sparkSession,
        map_concurrently(examples.sparkSession, fit_step, steps),
        schema,
    )
