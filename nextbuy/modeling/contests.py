"""Champion/challenger evaluation: promote a new model only if it outperforms the active one.

The candidate and the comparison result are saved as one new version in the model folder, which
takes effect once it is marked complete. If the job fails before then, the incumbent stays active.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nextbuy.functions.levels import threshold_score
from nextbuy.functions.rows import stack_rows
from nextbuy.modeling.boosting import COMPARISON_FILE, PurchaseModel, get_active_version
from nextbuy.operators.metrics import f1_by
from nextbuy.sources import folders

ROLES = INCUMBENT, CANDIDATE = "incumbent", "candidate"


@dataclass(frozen=True)
class ModelEvaluation:
    """A saved model's version, training cutoff and F1 score in a comparison."""

    version: str
    cutoff: int | None
    f1: float


@dataclass(frozen=True)
class ModelComparison:
    """Two model versions evaluated on the same labelled rows. Ties go to the incumbent."""

    entrants: dict[str, ModelEvaluation]

    @property
    def winner(self) -> str:
        return max(ROLES, key=lambda role: self.entrants[role].f1)

    @classmethod
    def held_at(
        cls, spark: SparkSession, folder: str, cutoff: int
    ) -> ModelComparison | None:
        """Load the latest comparison whose candidate was trained at ``cutoff``, if any."""
        for version in reversed(folders.list_complete_versions(spark, folder)):
            record = folders.read_json(spark, f"{version}/{COMPARISON_FILE}")
            if record and record["entrants"][CANDIDATE]["cutoff"] == cutoff:
                return cls(
                    {
                        role: ModelEvaluation(**fields)
                        for role, fields in record["entrants"].items()
                    }
                )
        return None

    @classmethod
    def hold(
        cls,
        folder: str,
        candidate: PurchaseModel,
        labelled_df: DataFrame,
        threshold: float,
    ) -> ModelComparison:
        """Evaluate a candidate against the active model, then save the candidate and the result."""
        spark = labelled_df.sparkSession
        versions = get_active_version(spark, folder), folders.next_version_name(
            spark, folder
        )
        models = {
            INCUMBENT: PurchaseModel.load(spark, folder, versions[0]),
            CANDIDATE: candidate,
        }
        predictions = stack_rows(
            {
                "role": role,
                "prediction": threshold_score(col(f"{role}_score"), threshold),
            }
            for role in ROLES
        )
        predictions_df = with_scores(labelled_df, models).select("label", predictions)
        f1 = dict(f1_by(predictions_df, "role", "f1").collect())
        evaluations = {
            role: ModelEvaluation(
                version, model.fitted_with.get("training_cutoff"), f1.get(role, 0.0)
            )
            for version, (role, model) in zip(versions, models.items())
        }
        comparison = cls(evaluations)
        path = f"{folder}/{versions[1]}"
        candidate.write(spark, path)
        record = asdict(comparison) | {"in_use": evaluations[comparison.winner].version}
        folders.write_json(spark, f"{path}/{COMPARISON_FILE}", record)
        folders.mark_complete(spark, path)
        return comparison

    def models(self, spark: SparkSession, folder: str) -> dict[str, PurchaseModel]:
        return {
            role: PurchaseModel.load(spark, folder, evaluation.version)
            for role, evaluation in self.entrants.items()
        }


def with_scores(df: DataFrame, models: dict[str, PurchaseModel]) -> DataFrame:
    """Add a ``<name>_score`` column with each model's predicted probability."""
    for name, model in models.items():
        df = model.predict_probability(df).withColumnRenamed("score", f"{name}_score")
    return df
