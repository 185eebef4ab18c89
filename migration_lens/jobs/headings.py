"""Mappings from column names to report headers, in display order."""

_PROJECT_HEADERS = {"collection": "Collection Name", "project": "Project Name"}
_REPOSITORY_HEADERS = {**_PROJECT_HEADERS, "repo": "Repository Name"}
_BRANCH_HEADERS = {**_REPOSITORY_HEADERS, "branch": "Branch Name"}

INVENTORY_HEADERS = {
    "collection": "Collection",
    "project_name": "Project Name",
    "repository_name": "Repository Name",
    "branch_name": "Branch Name",
}

GIT_HEADERS = {
    "source_code": {
        **_BRANCH_HEADERS,
        "file_name": "File Name",
        "file_type": "File Type",
        "folder_level": "Folder Level",
        "path": "Path",
        "size_bytes": "Size (Bytes)",
        "last_modified": "Last Modified Time",
        "author": "Author",
        "comments": "Comments",
        "commit_id": "Commit ID",
        "commit_count": "Commit Count",
    },
    "commits": {
        **_BRANCH_HEADERS,
        "commit_id": "Commit ID",
        "commit_message": "Commit Message",
        "author": "Author",
        "commit_date": "Commit Date",
    },
    "tags": {
        **_REPOSITORY_HEADERS,
        "tag_name": "Tag Name",
        "tag_id": "Tag ID",
        "tag_message": "Tag Message",
        "commit_id": "Commit ID",
        "commit_message": "Commit Message",
        "author": "Author",
        "date_time": "Date & Time",
    },
}

TFVC_BRANCH_HEADERS = {
    **_REPOSITORY_HEADERS,
    "branch_name": "Branch Name",
    "item_count": "File count",
}
TFVC_FILE_HEADERS = {
    "project": "Root Folder",
    "project_folder": "Project Folder",
    "file_name": "File Name",
    "file_type": "File Type",
    "size_bytes": "File Size (bytes)",
    "file_path": "File Path",
    "last_modified": "Last modified (time&date)",
    "author": "Author",
    "comment": "Comment",
    "changeset_id": "Changeset ID",
}
TFVC_CHANGESET_HEADERS = {
    **_PROJECT_HEADERS,
    "changeset_id": "Changeset ID",
    "author": "Author",
    "time_date": "Time Date",
    "comment": "Comment",
}
TFVC_SHELVESET_HEADERS = {
    "collection": "Collection Name",
    "shelveset_name": "Shelveset Name",
    "shelveset_id": "Shelveset ID",
    "author": "Author",
    "created_date": "Created Date",
    "comment": "Comment",
}

WORK_ITEM_HEADERS = {
    **_PROJECT_HEADERS,
    "id": "ID",
    "title": "Work Item Name",
    "work_item_type": "Type",
    "description": "Description",
    "assignee": "Assignee",
    "created_by": "Created By",
    "comment": "Comment",
    "created_date": "Created Date",
    "state": "State",
    "links": "Links",
    "tags": "Tags",
}
WORK_ITEM_COUNT_HEADERS = {
    **_PROJECT_HEADERS,
    "work_item_type": "Work Item Type",
    "item_count": "Count",
}
