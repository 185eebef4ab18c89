"""Pre-migration checks for work items that write output or raise on failure."""

from pyspark.sql import DataFrame, SparkSession

from migration_lens.errors import ValidationError
from migration_lens.mapping.document import MAX_ATTACHMENT_BYTES
from migration_lens.plans.work_items import type_model, validation
from migration_lens.plans.work_items.attachments import attached_files
from migration_lens.scratch import materialize
from migration_lens.sources.estate import Estate, Source
from migration_lens.sources.output import Output


def validate_reflected_field(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Check that every target work-item type has the reflected ID field. If ``strict``, raise when it is missing."""
    results_df = validation.marker_field(Estate.open(spark, source))
    if strict and (failed_count := results_df.filter("status = 'fail'").count()):
        raise ValidationError(
            f"the targets of {failed_count} pairs have work-item types without the marker field"
        )
    return results_df


def validate_attachments(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    max_bytes: int = MAX_ATTACHMENT_BYTES,
) -> DataFrame:
    """Write the attachments that can be migrated, and quarantine those that are too large or of unknown size."""
    attachments_df = materialize(attached_files(Estate.open(spark, source), max_bytes))
    Output(spark, output).write(
        accepted=attachments_df.filter("status = 'ok'").drop("status"),
        quarantined=attachments_df.filter("status != 'ok'").withColumnRenamed(
            "status", "reason"
        ),
    )
    return attachments_df.drop("project", "attachment_id")


def work_item_type_suggestion(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Train and save a classifier on titles, then predict a standard work-item type for every item with a title.

    Accuracy on the holdout set is written alongside the model.
    """
    writer = Output(spark, output)
    examples_df = materialize(type_model.build_examples(Estate.open(spark, source)))
    model_df = writer.publish("model", type_model.train(examples_df))
    predictions_df = writer.publish(
        "suggestions", type_model.predict_labels(examples_df, model_df)
    )
    writer.write(accuracy=type_model.compute_accuracy(predictions_df))
    return predictions_df
