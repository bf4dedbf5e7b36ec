"""Binary text classification using tokenization, feature hashing and logistic regression."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtable.ml.classifiers import NothingToLearn, drop_training_summary
from flowtable.ml.evaluation import EvaluationResult, evaluate
from flowtable.ml.indexing import LabelIndex
from flowtable.ml.split import TRAIN_TEST_WEIGHTS, assign_splits
from flowtable.ml.text_features import build_hashing_stages
from flowtable.plans.reuse import cached
from flowtable.plans.sizing import repartition_small_input


@dataclass(frozen=True)
class TextClassifier:
    """A fitted pipeline that stores one coefficient per hash bucket, regardless of the training set size."""

    pipeline: PipelineModel

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        text: str,
        label: str,
        num_buckets: int = 1_000,
        reg_param: float = 0.01,
        max_iterations: int = 20,
    ) -> "TextClassifier":
        """Train on rows with non-null text and a label of 0 or 1; ``reg_param`` is the L2 regularization strength."""
        labeled = df.filter(F.col(text).isNotNull() & F.col(label).isin(0, 1))
        if labeled.isEmpty():
            raise NothingToLearn("no text has a label of 0 or 1")
        featurizer = PipelineModel(
            build_hashing_stages("_text", num_buckets, "features")
        )
        labeled = repartition_small_input(labeled).select(
            F.col(text).alias("_text"), F.col(label).alias("label")
        )
        # The estimator scans its input twice before persisting it, and feature hashing costs more than the fit.
        with cached(
            featurizer.transform(labeled).select("features", "label")
        ) as train_df:
            model = LogisticRegression(
                maxIter=max_iterations, regParam=reg_param, rawPredictionCol=""
            ).fit(train_df)
        drop_training_summary(model)
        return cls(PipelineModel([*featurizer.stages, model]))

    @classmethod
    def load(cls, path: str) -> "TextClassifier":
        """Load a model written by :meth:`save`."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.pipeline.save(path)

    def score(self, df: DataFrame, text: str) -> DataFrame:
        """Add ``probability`` (of label 1) and ``prediction`` to a batch or streaming DataFrame. Drops null texts."""
        scored = self.pipeline.transform(
            repartition_small_input(df.dropna(subset=text)).withColumn(
                "_text", F.col(text)
            )
        )
        probability = vector_to_array(F.col("probability"))[1]
        return scored.select(
            *df.columns, probability.alias("probability"), "prediction"
        )


def evaluate_on_held_out(
    df: DataFrame, text: str, label: str, seed: int = 0
) -> EvaluationResult:
    """Train on 70% of the labeled texts and evaluate on the rest.

    The split is keyed on the text rather than the row, so duplicates cannot leak between the training and test sets.
    """
    split_df = assign_splits(
        df.filter(F.col(label).isin(0, 1)).select(text, label),
        text,
        TRAIN_TEST_WEIGHTS,
        seed,
    )
    is_train = F.col("subset") == "train"
    scored = TextClassifier.fit(split_df.filter(is_train), text, label).score(
        split_df.filter(~is_train), text
    )
    column_mapping = {"label": label, "predicted": "prediction"}
    string_cols = [
        F.col(column).cast("int").cast("string").alias(name)
        for name, column in column_mapping.items()
    ]
    return evaluate(
        scored.select(*string_cols), LabelIndex.of(df.sparkSession, ["0", "1"])
    )
