"""Composite key columns for the entities in an estate. An identifier is unique only within its parent."""

PROJECT_KEY = ("collection", "project")
REPOSITORY_KEY = (*PROJECT_KEY, "repo")
BRANCH_KEY = (*REPOSITORY_KEY, "branch")
WORK_ITEM_KEY = ("collection", "id")
CHANGE_KEY = ("collection", "changeset_id", "ordinal")

TARGET_PROJECT_KEY = ("target_collection", "target_project")
TARGET_REPOSITORY_KEY = (*TARGET_PROJECT_KEY, "target_repo")
SOURCE_TO_TARGET_COLUMNS = dict(zip(REPOSITORY_KEY, TARGET_REPOSITORY_KEY))

# Sort keys for rows in a paginated listing and for elements in raw response pages, respectively.
LISTING_ORDER = ("page", "ordinal")
PAGE_ORDER = ("page_id", "position")
