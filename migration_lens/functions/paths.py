"""Column expressions for server URLs, file paths and work item area and iteration paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from migration_lens.functions.text import ColumnLike, as_column, trim

# URLs that contain this domain belong to the hosted service.
HOSTED_DOMAIN = "hosted.example"


def last_segment(path: ColumnLike) -> Column:
    """Return the part after the last slash, or the whole path if there is no slash."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: ColumnLike) -> Column:
    """Return the path up to and including its last slash, or an empty string if there is no slash."""
    return F.left(path, F.length(path) - F.length(last_segment(path)))


def parent_path(path: ColumnLike) -> Column:
    """Return the part before the last slash, or null if there is no slash."""
    path = as_column(path)
    return F.when(
        path.contains("/"),
        F.left(path, F.length(path) - F.length(last_segment(path)) - 1),
    )


def count_slashes(path: ColumnLike) -> Column:
    return F.octet_length(path) - F.octet_length(F.replace(path, F.lit("/"), F.lit("")))


def ancestors(path: ColumnLike) -> Column:
    """Return every prefix of the path that is followed by a slash: ``/a/b`` gives ``['', '/a']``."""
    path = as_column(path)
    return F.transform(
        F.array_repeat(path, count_slashes(path)),
        lambda full_path, index: F.call_function(
            "substring_index", full_path, F.lit("/"), index + 1
        ),
    )


def is_within_folder(path: ColumnLike, folder: ColumnLike) -> Column:
    """Check whether the path is the folder itself or one of its descendants."""
    return F.startswith(F.concat(path, F.lit("/")), F.concat(folder, F.lit("/")))


def relative_to(path: ColumnLike, prefix: ColumnLike) -> Column:
    """Return the rest of the path after its prefix, without leading slashes."""
    return F.regexp_replace(F.substr(path, F.length(prefix) + 1), "^/+", "")


def project_root(project: ColumnLike) -> Column:
    """Return the TFVC root folder of a project."""
    return F.concat(F.lit("$/"), project)


def normalize_url(url: ColumnLike) -> Column:
    return F.regexp_replace(trim(url), r"/+\z", "")


def strip_scheme(url: ColumnLike) -> Column:
    return F.regexp_replace(url, "^https?://", "")


def build_git_remote_url(
    scheme: str, url: ColumnLike, project: ColumnLike, repo: ColumnLike
) -> Column:
    return F.format_string(
        f"{scheme}://%s/%s/_git/%s", strip_scheme(url), project, repo
    )


def server_kind(url: ColumnLike, hosted_domain: str = HOSTED_DOMAIN) -> Column:
    return F.when(as_column(url).contains(hosted_domain), "organization").otherwise(
        "collection"
    )


def node_path_prefixes(node_path: ColumnLike) -> Column:
    """Return every backslash-delimited prefix of an area or iteration path, ending with the full path."""
    segments = F.split(node_path, r"\\")
    return F.transform(
        segments, lambda _, depth: F.array_join(F.slice(segments, 1, depth + 1), "\\")
    )


def replace_path_root(node_path: ColumnLike, project: ColumnLike) -> Column:
    """Replace the root segment of an area or iteration path with the given project."""
    old_root = F.substring_index(node_path, "\\", 1)
    return F.concat(project, F.substr(node_path, F.length(old_root) + 1))
