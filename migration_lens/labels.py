"""String constants used by the servers and in reports."""

BRANCH_REF_PREFIX = "refs/heads/"
TAG_REF_PREFIX = "refs/tags/"

# Placeholders for missing values in reports.
NOT_AVAILABLE = "N/A"
NO_COMMENT = "No comment"
NO_COMMENTS = "No comments"
NOT_TAGGED = "not tagged"
UNNAMED_BRANCH = "Unnamed Branch"
EMPTY_CELL = "NULL"

TFVC_REPOSITORY = "TFVC"
ROOT_SUFFIX = " [root]"

# Reconciliation statuses.
MATCHED = "MATCHED"
NOT_MATCHED = "NOT MATCHED"
EMPTY = "EMPTY"
