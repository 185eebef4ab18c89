"""Jobs that build snapshots, manifests, check-in requests and file trees from TFVC change logs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from migration_lens.functions.content import looks_binary, byte_length
from migration_lens.functions.text import folder_label
from migration_lens.keys import PROJECT_KEY
from migration_lens.operators.joins import lookup_join
from migration_lens.plans.tfvc import history, replay
from migration_lens.plans.tfvc.replay import FILE_KEY
from migration_lens.scratch import materialize
from migration_lens.sources import file_tree
from migration_lens.sources.estate import Estate, Source
from migration_lens.sources.output import Output, Sheet
from migration_lens.sources.tables import BY_PROJECT, FORMAT_OPTIONS


def tfvc_migration_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    boundary: bool = False,
) -> DataFrame:
    """Replay each migration pair's change log into a snapshot, and write an upload manifest with Base64 content."""
    estate = Estate.open(spark, source)
    writer = Output(spark, output)
    files_df = replay.build_snapshot(
        estate,
        replay.with_target_version(
            estate, replay.aggregate_changes_by_path(estate, boundary)
        ),
    )
    snapshot_df = writer.write(
        snapshot=Sheet(files_df.drop("version"), BY_PROJECT),
        rejected_form_rows=estate.rejected("tfvc_migration"),
    )["snapshot"].read()
    return writer.publish(
        "manifest",
        replay.build_upload_manifest(snapshot_df, text_as_text=False),
        BY_PROJECT,
    )


def tfvc_migration_with_deletes_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    boundary: bool = False,
) -> DataFrame:
    """Write a manifest with text files as plain text, binary files as Base64, and deletes for the target."""
    estate = Estate.open(spark, source)
    paths_df = materialize(
        replay.with_target_version(
            estate, replay.aggregate_changes_by_path(estate, boundary)
        )
    )
    tables = Output(spark, output).write(
        manifest=Sheet(
            replay.build_manifest_with_deletes(estate, paths_df), BY_PROJECT
        ),
        skipped_deletes=replay.skipped_deletes(paths_df),
        rejected_form_rows=estate.rejected("tfvc_migration"),
    )
    return tables["manifest"].read()


def tfvc_manifest_json(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    request_bytes: int = replay.MAX_REQUEST_BYTES,
) -> DataFrame:
    """Write check-in requests as JSON Lines partitioned by migration pair, then read them back and summarize them."""
    estate = Estate.open(spark, source)
    writer = Output(spark, output)
    manifest_df = tfvc_migration_with_deletes_job(spark, estate, writer.folder)
    requests_df = replay.build_check_in_requests(manifest_df, request_bytes)
    requests_dir = writer.table("requests").next_folder()
    payloads_df = requests_df.select(
        _pair_folder_name().alias("pair"), "changes", "comment"
    )
    payloads_df.write.partitionBy("pair").json(requests_dir, ignoreNullFields=True)

    stored_df = spark.read.options(**FORMAT_OPTIONS["json"]).json(
        requests_dir, f"{replay.REQUEST_SCHEMA}, pair string"
    )
    totals_df = replay.summarize_requests(stored_df, ["pair"])
    return _get_pair_folders(estate).join(totals_df, "pair").drop("pair")


def tfvc_file_tree_scan(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export each migration pair's snapshot to disk, then scan it for each file's size, checksum and binary flag."""
    estate = Estate.open(spark, source)
    writer = Output(spark, output)
    paths_df = materialize(
        replay.filter_surviving_paths(replay.aggregate_changes_by_path(estate))
    )
    validated_df = materialize(
        file_tree.validate_file_paths(paths_df, PROJECT_KEY, "relative_path")
    )
    folders_df = writer.write(
        set_aside=validated_df.filter("obstacle IS NOT NULL").select(
            *FILE_KEY, "obstacle"
        ),
        pair_folders=_get_pair_folders(estate),
    )["pair_folders"].read()

    files_df = replay.with_content(estate, validated_df.filter("obstacle IS NULL"))
    export_df = files_df.withColumn(
        "path", F.concat_ws("/", _pair_folder_name(), "relative_path")
    )
    root_dir = file_tree.write_tree(export_df, writer.table("tree").next_folder())

    path_parts = F.split("path", "/", 2)
    scanned_df = file_tree.scan_tree(spark, root_dir).select(
        path_parts[0].alias("pair"),
        path_parts[1].alias("relative_path"),
        byte_length("content").alias("size_bytes"),
        F.sha2("content", 256).alias("sha256"),
        looks_binary("content").alias("is_binary"),
    )
    return lookup_join(scanned_df, folders_df, ["pair"]).select(
        *FILE_KEY, "size_bytes", "sha256", "is_binary"
    )


def tfvc_snapshot_latest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: int | None = None,
) -> DataFrame:
    """Write each collection's actual file tree and content, at the latest changeset or at ``as_of``."""
    snapshot_df = history.get_latest_snapshot(Estate.open(spark, source), as_of)
    return Output(spark, output).publish("snapshot", snapshot_df).drop("content")


def _pair_folder_name() -> Column:
    return folder_label(F.concat_ws("/", *PROJECT_KEY))


def _get_pair_folders(estate: Estate) -> DataFrame:
    return estate.pairs("tfvc_migration").select(
        *PROJECT_KEY, _pair_folder_name().alias("pair")
    )
