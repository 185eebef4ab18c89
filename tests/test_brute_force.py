"""Check results that cannot be expressed in SQL against Python reference code, error bounds and held-out data."""

import html
import json
import re
from collections import Counter, defaultdict
from datetime import datetime

from migration_lens import queries
from migration_lens.jobs.validation import work_item_type_suggestion
from migration_lens.jobs.work_items import attachment_link_repair
from tests.support import (
    to_multiset,
    run_sql_definition,
    collect_records,
    sql,
    read_stored_table,
)


def strip_html(markup):
    if markup is None:
        return None
    return re.sub(
        "<[^<]+?>", "", re.sub("<a [^>]*>(.*?)</a>", r"\1", html.unescape(markup))
    )


def parse_timestamp(text):
    for timestamp_format in ("%Y-%m-%dT%H:%M:%SZ", "%Y-%m-%dT%H:%M:%S.%fZ"):
        try:
            return datetime.strptime(text or "", timestamp_format)
        except ValueError:
            continue
    return datetime.min


def get_display_name(identity):
    try:
        name = json.loads(identity)["displayName"]
    except (ValueError, TypeError, KeyError):
        return identity
    return name if isinstance(name, str) else identity


def otherwise(value, default):
    return default if value is None else value


def test_comment_text_matches_reference(spark, any_estate):
    comments = sql(
        any_estate,
        "SELECT DISTINCT collection, work_item_id, ordinal, text FROM work_item_comments",
    )
    expected = [(*key, strip_html(text)) for *key, text in to_multiset(comments)]
    assert to_multiset(
        queries.work_item_comment_text(spark, any_estate)
    ) == to_multiset(expected)


def test_work_items_sheet_matches_reference(spark, any_estate):
    comments_by_item = defaultdict(list)
    for comment in sql(
        any_estate, "FROM work_item_comments ORDER BY ordinal"
    ).to_pylist():
        comments_by_item[comment["collection"], comment["work_item_id"]].append(comment)

    def build_expected_row(item):
        fields = {name.removeprefix("System."): value for name, value in item["fields"]}
        latest_comment = max(
            comments_by_item[item["collection"], item["id"]],
            key=lambda c: parse_timestamp(c["created_date"]),
            default={},
        )
        return (
            item["collection"],
            item["project"],
            item["id"],
            otherwise(fields.get("Title"), ""),
            otherwise(fields.get("WorkItemType"), "N/A"),
            otherwise(strip_html(fields.get("Description")), "N/A"),
            otherwise(get_display_name(fields.get("AssignedTo")), "N/A"),
            otherwise(get_display_name(fields.get("CreatedBy")), "N/A"),
            otherwise(strip_html(latest_comment.get("text")), "No comments"),
            otherwise(fields.get("CreatedDate"), ""),
            otherwise(fields.get("State"), "N/A"),
            len(item["relations"] or []),
            otherwise(fields.get("Tags"), "N/A"),
        )

    expected = map(
        build_expected_row, run_sql_definition(any_estate, "current_items").to_pylist()
    )
    assert to_multiset(queries.work_items_sheet(spark, any_estate)) == to_multiset(
        expected
    )


def test_approx_distinct_counts_are_within_five_percent(spark, any_estate):
    exact_counts = sql(
        any_estate,
        """SELECT collection, count(DISTINCT nullif(COLUMNS('_count'), '')) FROM (
               SELECT collection, if(git_object_type = 'blob', object_id, NULL) AS content_count FROM git_items
               UNION ALL BY NAME
               SELECT collection, commit_id AS commit_count, author.name AS author_count FROM git_commits
           ) GROUP BY ROLLUP (collection)""",
    ).to_pylist()
    estimates = {
        row["collection"]: row
        for row in collect_records(queries.approx_estate_distincts(spark, any_estate))
    }
    assert len(estimates) == len(exact_counts)
    for counts in exact_counts:
        estimate = estimates[counts.pop("collection")]
        assert estimate["level"] == (
            "total" if estimate["collection"] is None else "collection"
        )
        for name, count in counts.items():
            assert abs(estimate[name] - count) <= 0.05 * count


def test_size_quantile_rank_error_is_within_half_a_percent(spark, any_estate):
    sizes_by_group = defaultdict(list)
    for vcs, name in (("git", "seen_git_files"), ("tfvc", "seen_tfvc_items")):
        for item in run_sql_definition(any_estate, name).to_pylist():
            if item["size"] is not None and not item.get("folder"):
                sizes_by_group[vcs, item["collection"]].append(item["size"])
    rows = collect_records(queries.approx_file_size_quantiles(spark, any_estate))
    assert len(rows) == len(sizes_by_group)
    for row in rows:
        sizes = sizes_by_group[row["vcs"], row["collection"]]
        assert (row["file_count"], row["max_bytes"]) == (len(sizes), max(sizes))
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert row[name] in sizes
            assert (
                sum(size < row[name] for size in sizes)
                <= (quantile + 0.005) * len(sizes) + 1
            )
            assert (
                sum(size <= row[name] for size in sizes)
                >= (quantile - 0.005) * len(sizes) - 1
            )


def test_suggested_types_beat_majority_class_baseline_on_held_out_items(
    spark, samples, tmp_path
):
    rows = collect_records(
        work_item_type_suggestion(spark, str(samples / "sf0.1"), tmp_path)
    )
    majority_label = Counter(
        row["label"] for row in rows if row["split"] == "train"
    ).most_common(1)[0][0]
    held_out = [row for row in rows if row["split"] == "test"]
    accuracy = sum(row["suggested_type"] == row["label"] for row in held_out) / len(
        held_out
    )
    assert (
        accuracy
        > sum(row["label"] == majority_label for row in held_out) / len(held_out) + 0.15
    )
    assert to_multiset(read_stored_table(spark, tmp_path / "accuracy")) == to_multiset(
        [(len(held_out), accuracy)]
    )


def make_titled_item(item_id, title, work_item_type):
    fields = {"System.Title": title, "System.WorkItemType": work_item_type}
    return {
        "collection": "C",
        "project": "P",
        "id": item_id,
        "rev": 1,
        "fields": fields,
    }


def test_suggestions_use_only_training_labels_and_ignore_case(spark, estate_of):
    estate = estate_of(
        work_items=[
            make_titled_item(1, "crash on save", "Bug"),
            make_titled_item(2, "write plan", "Issue"),
            make_titled_item(3, "write notes", "User Story"),
            make_titled_item(5, "roadmap", "Epic"),
            make_titled_item(6, "CRASH!", "Defect"),
            make_titled_item(7, "???", None),
            make_titled_item(8, "", "Bug"),
        ]
    )
    suggestions = {
        row["id"]: (row["split"], row["suggested_type"])
        for row in collect_records(work_item_type_suggestion(spark, estate))
    }
    assert suggestions == {
        1: ("train", "Bug"),
        2: ("train", "Story"),
        3: ("train", "Story"),
        5: ("test", "Story"),
        6: ("apply", "Bug"),
        7: ("apply", "Story"),
    }


def test_suggested_type_is_null_without_training_items(spark, estate_of):
    estate = estate_of(work_items=[make_titled_item(5, "roadmap", "Epic")])
    assert to_multiset(work_item_type_suggestion(spark, estate)) == to_multiset(
        [("C", 5, "test", "Epic", None)]
    )


def test_attachment_link_repair_matches_reference(spark, any_estate, tmp_path):
    url_pattern = re.compile(
        r"https://files\.example/_apis/wit/attachments/([0-9a-f-]{36})"
    )
    project_pairs = {
        (pair["collection"], pair["project"]): pair
        for pair in run_sql_definition(any_estate, "work_item_pairs").to_pylist()
    }
    comments_by_item = defaultdict(dict)
    for comment in sql(any_estate, "FROM work_item_comments").to_pylist():
        comments_by_item[comment["collection"], comment["work_item_id"]][
            comment["ordinal"]
        ] = comment["text"]

    uploads = {
        row[:3]: row[3]
        for row in to_multiset(run_sql_definition(any_estate, "stored_uploads"))
    }
    expected, pending_uploads = [], set()
    for item in run_sql_definition(any_estate, "current_items").to_pylist():
        project_key = (item["collection"], item["project"])
        if project_key not in project_pairs:
            continue
        target_base_url = f"{project_pairs[project_key]['target_url']}/{project_pairs[project_key]['target_project']}"
        texts = {
            None: dict(item["fields"]).get("System.Description"),
            **comments_by_item[item["collection"], item["id"]],
        }
        for ordinal, text in texts.items():
            if matches := list(url_pattern.finditer(text or "")):
                missing_uploads = [
                    (*project_key, match[1])
                    for match in matches
                    if (*project_key, match[1]) not in uploads
                ]
                for match in matches:
                    if target_attachment_id := uploads.get((*project_key, match[1])):
                        text = text.replace(
                            match[0],
                            f"{target_base_url}/_apis/wit/attachments/{target_attachment_id}",
                        )
                row_key = (
                    item["collection"],
                    item["id"],
                    "description" if ordinal is None else "comment",
                    ordinal or 0,
                )
                expected.append(
                    (
                        *row_key,
                        text,
                        len(matches) - len(missing_uploads),
                        len(missing_uploads),
                    )
                )
                pending_uploads.update(missing_uploads)
    assert any(row[5] for row in expected)
    assert to_multiset(
        attachment_link_repair(spark, any_estate, tmp_path)
    ) == to_multiset(expected)
    assert to_multiset(
        read_stored_table(spark, tmp_path / "uploads_due")
    ) == to_multiset(pending_uploads)
