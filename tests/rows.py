"""Factories for landing table rows. The source is project P in collection C; the target is project Q in collection T."""

import json
from datetime import UTC, datetime

from migration_lens.functions.fields import CLOSED_DATE, REFLECTED_ID

SOURCE = {"collection": "C", "project": "P"}
TARGET = {"collection": "T", "project": "Q"}
SEQUENCE_COLUMNS = {
    "form_rows": "row_id",
    "api_pages": "page_id",
    "attachment_uploads": "upload_id",
}
FIELD_REFERENCE_NAMES = {"Marker": REFLECTED_ID, "ClosedDate": CLOSED_DATE}


def assign_sequence_ids(**tables: list[dict]) -> dict[str, list[dict]]:
    """Assign sequential IDs to each table's rows in input order, preserving any explicit values."""
    return {
        name: [
            {SEQUENCE_COLUMNS.get(name, "ordinal"): sequence_id, "page": 0, **row}
            for sequence_id, row in enumerate(rows, 1)
        ]
        for name, rows in tables.items()
    }


def make_form_row(name, **cells):
    defaults = {
        "server_url": "https://h/C",
        "project_name": "P",
        "target_url": "https://h/T",
        "target_project": "Q",
    }
    return {"form": name, **defaults, "repo_name": "r", **cells}


def make_page(resource, *elements, at=SOURCE, **columns):
    response = {
        "status": 200,
        "fetched_at": datetime(2024, 10, 1, tzinfo=UTC),
        "body": json.dumps({"value": elements}),
    }
    return {**at, "resource": resource, **response, **columns}


def make_page_from_names(resource, *names, at=SOURCE):
    return make_page(resource, *[{"name": name} for name in names], at=at)


def areas(*paths, at=TARGET):
    return make_page(
        "nodes", *[{"structureType": "area", "path": path} for path in paths], at=at
    )


def commit(commit_id, branch="main", at=SOURCE, date=None, **columns):
    commit_fields = {
        "commit_id": commit_id,
        "comment": f"about {commit_id}",
        "author": {"name": "Ada", "date": date},
    }
    return {**at, "repo": "r", "branch": branch, **commit_fields, **columns}


def make_tag(name, commit_id, date=None):
    """Build an annotated tag if ``date`` is given, otherwise a lightweight tag."""
    ref = {**SOURCE, "repo": "r", "name": f"refs/tags/{name}", "object_id": commit_id}
    annotation = {
        "message": "note",
        "tagged_object_id": commit_id,
        "tagged_by": {"name": "Bo", "date": date},
    }
    return (
        {
            **ref,
            "object_id": f"tag {name}",
            "peeled_object_id": commit_id,
            "annotation": annotation,
        }
        if date
        else ref
    )


def make_blob(path, object_id, branch="main", at=SOURCE, **columns):
    return {
        **at,
        "repo": "r",
        "branch": branch,
        "path": path,
        "object_id": object_id,
        **columns,
    }


def sizes(**size_by_object_id):
    return [
        {"object_id": object_id, "size": size}
        for object_id, size in size_by_object_id.items()
    ]


def make_tfvc_item(path, size=1, at=SOURCE, **columns):
    return {**at, "path": path, "size": size, **columns}


def make_tfvc_change(changeset_id, path, content=None, change_type="edit", **columns):
    change_fields = {
        "changeset_id": changeset_id,
        "path": path,
        "content": content,
        "change_type": change_type,
    }
    return {"collection": "C", "ordinal": 0, **change_fields, **columns}


def make_work_item(item_id, *relations, rev=1, at=SOURCE, more=None, **fields):
    """Build a work item row. Pass fields by short name as keyword arguments, or by full reference name in ``more``."""
    qualified_fields = {
        FIELD_REFERENCE_NAMES.get(name, f"System.{name}"): value
        for name, value in fields.items()
    }
    return {
        **at,
        "id": item_id,
        "rev": rev,
        "fields": {**qualified_fields, **(more or {})},
        "relations": list(relations),
    }


def make_revision(item_id, rev, work_item_type=None, **fields):
    return {
        **make_work_item(item_id, rev=rev, **fields),
        "work_item_type": work_item_type,
        "changed_date": f"day {rev}",
    }


def make_migrated_item(source_id, target_id, *relations, **fields):
    return make_work_item(
        target_id,
        *relations,
        at=TARGET,
        Marker=f"https://h/C/P/_workitems/edit/{source_id}",
        **fields,
    )


def make_link(linked_id, link_type="Related"):
    return {
        "rel": f"System.LinkTypes.{link_type}",
        "url": f"https://h/_apis/wit/workItems/{linked_id}",
    }


def make_attachment_url(attachment_id):
    return f"https://h/C/_apis/wit/attachments/{attachment_id}"


def make_attachment_relation(attachment_id, size=1):
    return {
        "rel": "AttachedFile",
        "url": attachment_id and make_attachment_url(attachment_id),
        "name": "f",
        "resource_size": size,
    }


def make_upload(attachment_id, target_attachment_id, status=201, target_project="Q"):
    ids = {"attachment_id": attachment_id, "target_attachment_id": target_attachment_id}
    return {
        "collection": "C",
        "target_collection": "T",
        "target_project": target_project,
        "status": status,
        **ids,
    }
