"""Classify work items into the standard types by title, using multinomial naive Bayes.

The model is a table with one weight per word and label. Training is a single aggregation and scoring a
single join. Weights are integers, so scores do not depend on summation order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migration_lens.functions.fields import TITLE, TYPE, field
from migration_lens.functions.text import lookup_value
from migration_lens.keys import WORK_ITEM_KEY
from migration_lens.operators.joins import lookup_join
from migration_lens.scratch import materialize
from migration_lens.sources.estate import Estate

TYPE_TO_LABEL = {
    **{name: name for name in ("Bug", "Task", "Test Case", "Feature", "Epic")},
    **dict.fromkeys(
        ("User Story", "Product Backlog Item", "Requirement", "Issue"), "Story"
    ),
}
LABELS = sorted(set(TYPE_TO_LABEL.values()))
HOLDOUT_MODULUS = 5
# The empty token is added once to every title. Its weights encode the class priors.
PRIOR_TOKEN = ""
WEIGHT_SCALE = 1_000_000


def build_examples(estate: Estate) -> DataFrame:
    """Return the ``label``, ``split`` and distinct title ``words`` of each item with a non-empty title."""
    items_df = estate.current_items(
        title=field(TITLE), label=lookup_value(field(TYPE), TYPE_TO_LABEL)
    )
    tokens = F.array_union(
        F.array(F.lit(PRIOR_TOKEN)), F.split(F.lower("title"), r"[^\p{L}\p{M}\p{N}]+")
    )
    split = (
        F.when(F.isnull("label"), "apply")
        .when(F.col("id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return items_df.filter("title != ''").select(
        *WORK_ITEM_KEY, split.alias("split"), "label", tokens.alias("words")
    )


def train(examples_df: DataFrame) -> DataFrame:
    """Fit a ``(word, weights)`` model on the training split. Labels with no examples get null weights."""
    counts_df = materialize(
        examples_df.filter("split = 'train'")
        .select("label", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            F.array(*[F.count_if(F.col("label") == label) for label in LABELS]).alias(
                "counts"
            )
        )
    )
    is_prior = F.col("word") == PRIOR_TOKEN
    label_counts = [F.col("counts")[index] for index in range(len(LABELS))]
    totals = counts_df.agg(
        F.array(*[F.sum(F.when(is_prior, count)) for count in label_counts]).alias(
            "titles"
        ),
        F.array(*[F.sum(F.when(~is_prior, count + 1)) for count in label_counts]).alias(
            "smoothed_words"
        ),
    ).first()

    def compute_weight(
        count: Column, title_count: int | None, smoothed_word_count: int | None
    ) -> Column:
        raw_weight = F.when(is_prior, count).otherwise(
            (count + 1) / (smoothed_word_count or 1)
        )
        return (F.log(raw_weight) * WEIGHT_SCALE if title_count else F.lit(None)).cast(
            "bigint"
        )

    weights = map(compute_weight, label_counts, totals.titles, totals.smoothed_words)
    return counts_df.select("word", F.array(*weights).alias("weights"))


def predict_labels(examples_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Predict the most likely label for each example, ignoring out-of-vocabulary words."""
    group_columns = [*WORK_ITEM_KEY, "split", "label"]
    word_weights_df = lookup_join(
        examples_df.select(*group_columns, F.explode("words").alias("word")),
        model_df,
        ["word"],
        "left",
    )
    scores = F.array(*[F.sum(F.col("weights")[index]) for index in range(len(LABELS))])
    best_index = F.array_position(scores, F.array_max(scores)).cast("int") - 1
    return word_weights_df.groupBy(*group_columns).agg(
        F.get(F.lit(LABELS), best_index).alias("suggested_type")
    )


def compute_accuracy(predictions_df: DataFrame) -> DataFrame:
    """Return the size of the held-out test split and the prediction accuracy on it."""
    test_df = predictions_df.filter("split = 'test'")
    return test_df.agg(
        F.count("*").alias("test_items"),
        F.expr("avg(int(suggested_type <=> label)) AS accuracy"),
    )
