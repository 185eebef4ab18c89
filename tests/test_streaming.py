"""The streaming jobs end at the same result whatever the order, batching and restarts."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from migration_lens.errors import InputError
from migration_lens.streaming import jobs
from tests.support import to_multiset, run_sql_definition

STREAMING_JOBS = {
    "api_pages": jobs.stream_page_landing,
    "git_commits": jobs.stream_commit_inventory,
    "tfvc_changes": jobs.stream_tfvc_snapshot,
    "work_item_revisions": jobs.stream_work_item_sync,
    "git_refs": jobs.stream_reconciliation,
}


@pytest.mark.parametrize("table", STREAMING_JOBS)
def test_restarts_an_old_file_and_a_replayed_batch_change_nothing(
    spark, odd_estate, tmp_path, table
):
    job = STREAMING_JOBS[table]
    source = tmp_path / "source"
    output = tmp_path / "output"
    landing = source / f"{table}.parquet"
    landing.mkdir(parents=True)
    shutil.copy(f"{odd_estate}/form_rows.parquet", source)
    rows = pq.read_table(f"{odd_estate}/{table}.parquet")

    def arrive(part):
        pq.write_table(
            rows.take(list(range(part, rows.num_rows, 3))), landing / f"{part}.parquet"
        )

    before_any = job(spark, source, output)
    assert (
        before_any.filter("status != 'EMPTY'") if table == "git_refs" else before_any
    ).isEmpty()
    arrive(2)
    arrive(0)
    job(spark, source, output, files_per_batch=1)
    # Without its commit record, Spark hands the last batch over a second time.
    for checkpoint in (output / "checkpoint" / table).iterdir():
        for name in ("1", ".1.crc"):
            (checkpoint / "commits" / name).unlink()
    arrive(1)
    # A file that was copied with its times is far older than those that are already there.
    os.utime(landing / "1.parquet", (0, time.time() - 30 * 86_400))
    assert to_multiset(job(spark, source, output, files_per_batch=1)) == to_multiset(
        run_sql_definition(odd_estate, job.__name__)
    )


def test_the_commit_table_holds_each_commit_of_a_branch_once(
    spark, odd_estate, tmp_path
):
    landing = tmp_path / "git_commits.parquet"
    landing.mkdir()
    for name in ("first.parquet", "again.parquet"):
        shutil.copy(f"{odd_estate}/git_commits.parquet", landing / name)
    jobs.stream_commit_inventory(
        spark, tmp_path, tmp_path / "output", files_per_batch=1
    )
    commits = spark.read.parquet(f"{tmp_path}/output/branch_commits").filter(
        "branch IS NOT NULL"
    )
    key = ["collection", "project", "repo", "branch", "commit_id"]
    assert to_multiset(commits.select(key)) == to_multiset(
        run_sql_definition(odd_estate, "seen_commits").select(key)
    )


def test_tables_without_their_checkpoint_are_refused(spark, odd_estate, tmp_path):
    (tmp_path / "snapshot").mkdir()
    with pytest.raises(InputError, match="no checkpoint"):
        jobs.stream_tfvc_snapshot(spark, odd_estate, tmp_path)


def test_every_page_is_landed_or_quarantined(spark, odd_estate, tmp_path):
    for _ in range(2):
        jobs.stream_page_landing(spark, odd_estate, tmp_path)
    places = ["page_id", "position"]
    elements, quarantined = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("elements", "quarantined_pages")
    )
    assert to_multiset(elements.select(places)) == to_multiset(
        run_sql_definition(odd_estate, "listed").select(places)
    )
    pages = pq.read_metadata(f"{odd_estate}/api_pages.parquet").num_rows
    assert (
        quarantined.count()
        == pages - run_sql_definition(odd_estate, "good_pages").num_rows
    )


def test_a_watching_stream_takes_up_files_that_arrive_while_it_runs(
    spark, odd_estate, tmp_path
):
    landing = tmp_path / "tfvc_changes.parquet"
    commits = (
        tmp_path / "output" / "checkpoint" / "tfvc_changes" / "snapshot" / "commits"
    )
    landing.mkdir()
    rows = pq.read_table(f"{odd_estate}/tfvc_changes.parquet")
    with ThreadPoolExecutor(max_workers=1) as pool:
        running = pool.submit(
            jobs.stream_tfvc_snapshot,
            spark,
            tmp_path,
            tmp_path / "output",
            every="1 second",
        )
        try:
            for number, part in enumerate([rows.slice(500), rows.slice(0, 500)]):
                pq.write_table(part, landing / "_arriving")
                (landing / "_arriving").rename(landing / f"{number}.parquet")
                deadline = time.monotonic() + 120
                while not (commits / str(number)).exists():
                    assert time.monotonic() < deadline and not running.done()
                    time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert to_multiset(running.result()) == to_multiset(
        run_sql_definition(odd_estate, "stream_tfvc_snapshot")
    )
