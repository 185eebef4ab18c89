"""Schemas for the landing tables and for the elements in raw API response pages."""

from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

LANDING_SCHEMAS = {
    "api_pages": """
        page_id bigint, collection string, project string, resource string, page_token string,
        next_token string, status int, fetched_at timestamp, elapsed_ms int, body string""",
    "git_refs": """
        collection string, project string, repo string, page int, ordinal int, name string,
        object_id string, peeled_object_id string,
        annotation struct<message: string, tagged_object_id: string,
                          tagged_by: struct<name: string, date: string>>""",
    "git_commits": """
        collection string, project string, repo string, branch string, fetched_at timestamp, page int,
        ordinal int, commit_id string, comment string, author struct<name: string, date: string>,
        parents array<string>, changed_paths array<string>""",
    "git_items": """
        collection string, project string, repo string, branch string, page int, ordinal int,
        path string, object_id string, git_object_type string, is_folder boolean""",
    "git_blobs": "object_id string, size bigint",
    "tfvc_items": """
        collection string, project string, page int, ordinal int, path string, is_folder boolean,
        size bigint, version bigint""",
    "tfvc_changesets": """
        collection string, project string, page int, ordinal int, changeset_id bigint, comment string,
        created_date string, author struct<display_name: string>""",
    "tfvc_changes": """
        collection string, changeset_id bigint, ordinal int, change_type string, path string,
        source_path string, content binary, fetched_at timestamp""",
    "work_items": """
        collection string, project string, id bigint, rev int, fields map<string, string>,
        relations array<struct<rel: string, url: string, name: string, resource_size: bigint>>""",
    "work_item_revisions": """
        collection string, project string, id bigint, rev int, work_item_type string,
        changed_date string, fields map<string, string>, fetched_at timestamp""",
    "work_item_comments": """
        collection string, project string, work_item_id bigint, ordinal int, text string,
        created_date string""",
    "attachment_uploads": """
        upload_id bigint, collection string, attachment_id string, target_collection string,
        target_project string, status int, target_attachment_id string, fetched_at timestamp""",
}


def _members(*string_fields: str, **typed_fields: DataType) -> StructType:
    field_types = {**dict.fromkeys(string_fields, StringType()), **typed_fields}
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


# Element schema for each resource. The first field is the element's key.
RESOURCE_SCHEMAS = {
    "projects": _members("id", "name", "state"),
    "processes": _members("typeId", "name"),
    "users": _members("uniqueName", "displayName"),
    "shelvesets": _members(
        "id", "createdDate", "comment", owner=_members("displayName")
    ),
    "repositories": _members("id", "name", "defaultBranch"),
    "properties": _members("name", "value"),
    "tfvc_branches": _members("path", "name"),
    "workitem_types": _members("name", fields=ArrayType(StringType())),
    "nodes": _members("path", "structureType"),
}
