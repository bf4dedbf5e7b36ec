"""Classification metrics comparing ``predicted`` with ``label``, computed in a single pass over the predictions."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtable.ml.indexing import LabelIndex
from flowtable.operators.grouping import count_by
from flowtable.plans.sizing import task_count
from flowtable.plans.workspace import materialize


class EvaluationResult(NamedTuple):
    """A confusion matrix (count ``n`` per ordered class pair) and metrics, which are None without predictions."""

    confusion: DataFrame
    accuracy: float | None
    weighted_f1: float | None

    def report(self) -> DataFrame:
        """Return the confusion matrix with accuracy and weighted F1 added to every row."""
        metrics = {"accuracy": self.accuracy, "weighted_f1": self.weighted_f1}
        return self.confusion.withColumns(
            {name: F.lit(value).cast("double") for name, value in metrics.items()}
        )


def evaluate(predictions: DataFrame, classes: LabelIndex) -> EvaluationResult:
    """Compute the confusion matrix and derive accuracy and weighted F1 from its counts."""
    counts = materialize(count_by(predictions, "label", "predicted"))
    num_classes = classes.labels.count()
    class_index = F.explode(F.sequence(F.lit(0), F.lit(num_classes - 1))).alias(
        "label_index"
    )
    class_pairs = classes.labels.repartition(
        task_count(classes.labels, growth=num_classes)
    ).select("label", class_index)
    zero_counts = classes.decode(class_pairs, "predicted").select(
        "label", "predicted", F.lit(0).alias("n")
    )
    confusion = (
        counts.unionByName(zero_counts)
        .groupBy("label", "predicted")
        .agg(F.sum("n").alias("n"))
    )
    return EvaluationResult(confusion, *_scores(counts))


def _scores(counts: DataFrame) -> tuple[float | None, float | None]:
    def sum_where(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    is_actual = F.col("class") == F.col("label")
    is_predicted = F.col("class") == F.col("predicted")
    per_class = (
        counts.withColumn(
            "class", F.explode(F.array_distinct(F.array("label", "predicted")))
        )
        .groupBy("class")
        .agg(
            sum_where(is_actual & is_predicted).alias("right"),
            sum_where(is_actual).alias("actual"),
            sum_where(is_predicted).alias("chosen"),
        )
    )
    f1 = 2 * F.col("right") / (F.col("actual") + F.col("chosen"))
    total = F.sum("actual")
    return tuple(
        per_class.agg(
            F.sum("right") / total, F.sum(f1 * F.col("actual")) / total
        ).first()
    )
