"""Shared model utilities: majority-vote labels, a deterministic split, training and scoring."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, expr, struct, substring, when

from slabworks.functions.values import ColumnOrName, is_non_empty
from slabworks.runtime import materialize_as_table, save_with_metrics
from slabworks.sources.reports import Reports
from slabworks.sources.tables import Table


def get_majority_labels(df: DataFrame, key_col: str, label_col: str) -> DataFrame:
    """Return each key's most frequent non-empty label (smallest on ties), or null if none."""
    label_counts = df.groupBy(key_col, label_col).count()
    sort_key = when(is_non_empty(label_col), struct(-col("count"), label_col))
    return label_counts.groupBy(key_col).agg(F.min(sort_key)[label_col].alias("label"))


def assign_split(digest: ColumnOrName, label_col: str) -> Column:
    """Assign ``train`` (75%) or ``test`` (25%) by hex digest, or ``unlabeled`` for a null label.

    Splitting on a content hash keeps duplicates together and assignments stable as data grows.
    """
    return (
        when(col(label_col).isNull(), "unlabeled")
        .when(substring(digest, 1, 1) < "4", "test")
        .otherwise("train")
    )


def held_out_or_null(value: Column) -> Column:
    """Return ``value`` for ``test`` rows and null otherwise."""
    return when(col("split") == "test", value)


def accuracy() -> dict[str, Column]:
    """Return a metric for the fraction of held-out rows where ``predicted`` equals ``label``."""
    return {"accuracy": avg(held_out_or_null(expr("int(label <=> predicted)")))}


def train_and_score(
    examples: DataFrame,
    fit: Callable[[DataFrame], DataFrame],
    predict: Callable[[DataFrame, DataFrame], DataFrame],
    metrics: Mapping[str, Column],
    output_dir: str,
) -> DataFrame:
    """Fit a model on the ``train`` split, save it, and score all rows with the saved model.

    The model, predictions and a report of the held-out ``metrics`` are written to ``output_dir``.
    """
    spark = examples.sparkSession
    examples = materialize_as_table(examples)
    model = Table(spark, f"{output_dir}/model").replace(
        fit(examples.filter("split = 'train'"))
    )
    predictions, report = save_with_metrics(
        Table(spark, f"{output_dir}/predictions").replace,
        predict(examples, model),
        n_train=count_if(col("split") == "train"),
        n_test=count_if(col("split") == "test"),
        **metrics,
    )
    Reports(spark, output_dir).add("quality", report)
    return predictions
