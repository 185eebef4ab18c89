"""Generate a small estate covering the edge cases allowed in the landing tables.

All names, people, URLs and malformed responses are synthetic test data. Values are drawn from very
small pools so that duplicates, ties, collisions and cycles are common.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from migration_lens.sources.forms import FORM_COLUMNS, REQUIRED_COLUMNS

COLLECTIONS = ["Old", "new-org"]
PROJECTS = ["P", "P", "P2", "p", "É $1 %.*", "a/b"]
REPOS = ["app", "App", "lib é"]
BRANCHES = ["main", "main", "Main", "refs/heads/x", ""]
HASHES = [f"h{number}" for number in range(9)]
COMMITS = [f"c{number}" for number in range(12)]
GIT_PATHS = [
    "/",
    "/a",
    "/a/b.cs",
    "/a/b/c 😀.txt",
    "/a/b/",
    "//a",
    "a/b",
    "top",
    "/a//b",
    "/12",
    "/x-y:z",
    "",
    None,
]
TFVC_PATH_SUFFIXES = [
    *[
        "",
        "/",
        "/Main",
        "/Main/a.cs",
        "/Main/a.cs",
        "/Main2/a.cs",
        "/Main/Sub",
        "/Main/Sub/b:c.gz",
        "//Main/a.cs",
    ],
    *[
        "/.hidden",
        "/_x/.a.crc",
        "/a\\b",
        "/a/b",
        "/../up",
        "/x//y",
        "/tab\tname",
        "/é😀 %41",
        "/" + "n" * 201,
        "/d/",
    ],
    *[f"/Dev/Main/f{number}" for number in range(8)],
]
BRANCH_PATH_SUFFIXES = [
    "",
    "/Main",
    "/Main2",
    "/Main/",
    "/Main/Sub",
    "/Dev/Main",
    "/M:a?in",
    "/" + "n" * 40,
    "/" + "n" * 41,
]
CHANGE_TYPES = [
    "add",
    "edit",
    "edit",
    "edit, merge",
    "delete",
    "merge,\N{NO-BREAK SPACE}delete ",
    "undelete",
    None,
]
CONTENTS = [
    *[
        None,
        None,
        b"",
        b"a",
        b"a",
        b"a\r\nb\rc\n\r",
        b"\xef\xbb\xbfbom",
        b"\x00\x01",
        b"caf\xe9",
        b"\xed\xa0\x80",
    ],
    *[
        "é😀\N{LINE SEPARATOR}".encode(),
        b"x" * 1024 + b"\x00",
        b"x" * 1023 + b"\x7f",
        "wide".encode("utf-16"),
    ],
]
DATES = [
    *[
        "2024-03-10T05:30:00Z",
        "2024-03-10T05:30:00.5Z",
        "2024-03-10T05:30:00.500000Z",
        "2021-12-31T23:59:59.999999Z",
    ],
    *[
        "1969-07-20T20:17:40Z",
        "2023-02-30T00:00:00Z",
        "2023-01-01T24:00:00Z",
        "2023-01-01T10:00:00.1234567Z",
    ],
    *[
        "2023-01-01T10:00:00Z\n",
        "2023-01-01 10:00:00",
        "2023-01-01T10:00:00+01:00",
        "ZT",
        "",
        None,
    ],
    *["0001-01-02T00:00:00Z", "1582-10-10T00:00:00Z", "9999-01-01T00:00:00Z"],
]
NAMES = [
    "Ada Lund",
    "ada lund",
    "Ada Lunde",
    "Adé Lun",
    "Bo",
    "Ø😀",
    "Kit Orr",
    " Kit Orr",
    "Nobody Known",
]
IDENTITIES = [
    *NAMES,
    *[json.dumps({"displayName": name}) for name in [*NAMES[:4], "", None, 7]],
    *[
        '{"displayName": "Bo"} and more',
        '{"displayName": "Bo"',
        ' {"displayName": "Bo"}\n',
        '["Bo"]',
        '"Bo"',
        "",
    ],
]
WORK_ITEM_TYPES = [
    "Bug",
    "Bug",
    "User Story",
    "Task",
    "Test Plan",
    "Product Backlog Item",
    "bug",
    "Épic",
    "N/A",
    "",
]
NODE_PATH_SUFFIXES = [
    "",
    "\\",
    "\\Legacy",
    "\\Legacy\\Sprint 3",
    "\\Legacy2",
    "\\Team 1",
    "\\Team 10",
    "\\Team 1\\a\\ui\\ b;c \\",
]
NODE_PATH_SUFFIXES += [
    "\\R1\\Sprint 07",
    "\\Sprint 7\n",
    "\\x\ny\\Sprint 1",
    "\\Sprint ٣",
]
IMAGE_HTML = '<img src="https://files.example/_apis/wit/attachments/0a1b2c3d-0000-1111-2222-333344445555?fileName=a.png">'
MARKUP = [
    *[
        "",
        "plain",
        "1 &lt; 2 &amp;lt; &copy 2021 &#x1F600; &#150; &notit;",
        "&lt;b&gt;bold&lt;/b&gt;&nbsp;",
    ],
    *[
        '<a href="x">one\ntwo</a> <a b>\r</a><A c>d</A>',
        "<<p>> <>x> <p\n>",
        "done ##DONE## {0} $1 %s",
        IMAGE_HTML,
    ],
]
FIELD_VALUES = {
    "System.Title": [
        "Crash on save",
        "CRASH ON SAVE",
        "Write the plan",
        "é😀",
        "!!",
        "",
    ],
    "System.WorkItemType": WORK_ITEM_TYPES,
    "System.State": [
        "New",
        "Approved",
        "To Do",
        "Committed",
        "In Progress",
        "Done",
        "Active",
        "Removed",
        " ",
        "",
    ],
    "System.Description": MARKUP,
    "System.Tags": [
        "",
        ";",
        "ui; UI;ui ;\N{NO-BREAK SPACE}a\t",
        "BV:5;ScrumState:New;OriginalState:Done",
    ],
    "System.CreatedDate": DATES[:3],
    "System.ChangedDate": DATES,
    "Microsoft.VSTS.Common.ClosedDate": ["", None, None, DATES[0]],
    "Microsoft.VSTS.Common.AcceptanceCriteria": MARKUP,
    "Microsoft.VSTS.Common.BacklogPriority": ["1", "-2.5", ""],
    "Microsoft.VSTS.Common.StackRank": ["7", "1" * 19],
    "Microsoft.VSTS.Common.BusinessValue": ["5", "5", "5\n", ""],
    "Microsoft.VSTS.Common.Priority": ["1", "2"],
    "Microsoft.VSTS.Scheduling.Effort": ["3", "3.", None],
    "Microsoft.VSTS.CMMI.Blocked": ["Yes", "yes", "Yes; really", "No"],
    "Custom.Release": [
        "PRODUCT 2021.3 beta",
        "PRODUCT 2021\r4 PRODUCT 2022😀5",
        "PRODUCT 2021\n3",
        "product 2021.3",
    ],
    "Custom.Billable": ["true", "FALSE", ""],
    **dict.fromkeys(
        ["System.AssignedTo", "System.ChangedBy", "System.CreatedBy"], IDENTITIES
    ),
    **{
        f"Microsoft.VSTS.Common.{verb}By": IDENTITIES
        for verb in ("Activated", "Resolved", "Closed")
    },
}
REVISION_FIELDS = [
    f"System.{name}"
    for name in (
        "Title",
        "State",
        "AssignedTo",
        "ChangedBy",
        "AreaPath",
        "IterationPath",
    )
]
# IDs and revision numbers on both sides of the boundaries where ordered groups are split into blocks.
NUMERIC_IDS = [*range(1, 40), 65_535, 65_536, 65_537, 200_000, 2**31 - 1, 2**31, 2**40]
REVS = [0, 1, 2, 3, 5, 8, 65_535, 65_536, 300_000]
REFLECTED_ID_FIELD = "Custom.ReflectedWorkItemId"
ATTACHMENT_IDS = ["0a1b2c3d-0000-1111-2222-333344445555", "f-1", "F-1", "f2"]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    tables_with_duplicates = (
        "git_refs",
        "git_commits",
        "git_items",
        "git_blobs",
        "tfvc_items",
        "tfvc_changesets",
        "tfvc_changes",
    )
    tables_with_duplicates += (
        "work_items",
        "work_item_revisions",
        "work_item_comments",
    )
    tables = {
        name: getattr(generator, name)()
        for name in ("form_rows", "api_pages", *tables_with_duplicates)
    }
    for name, rows in tables.items():
        if name in tables_with_duplicates:
            rows += generator.choices(rows, k=len(rows) // 5)
        generator.shuffle(rows)
    for item in tables["work_items"]:
        for relation in item["relations"] or ():
            if relation and relation["rel"] == "AttachedFile":
                relation["url"] = generator.attachment_url()
    return {**tables, "attachment_uploads": generator.attachment_uploads()}


class _EdgeCaseGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def some(self, options, max_count):
        return self.choices(options, k=self.randint(0, max_count))

    def project(self):
        return {
            "collection": self.choice(COLLECTIONS),
            "project": self.choice(PROJECTS),
        }

    def repository(self):
        return {**self.project(), "repo": self.choice(REPOS)}

    def fetched(self):
        start = datetime(2024, 11, 2, 12, tzinfo=UTC)
        return {
            "fetched_at": start
            + timedelta(
                minutes=self.randrange(2000), seconds=self.pick(0, 0.05, 7.349, 59.96)
            )
        }

    def listing(self, count, row_factory):
        return [
            {**row_factory(), "page": index // 7, "ordinal": index % 7}
            for index in self.sample(range(3 * count), count)
        ]

    def unique(self, count, row_factory, *keys):
        return list(
            {
                tuple(row[key] for key in keys): row
                for row in (row_factory() for _ in range(count))
            }.values()
        )

    def url(self, collection):
        return (
            self.pick(
                "https://one.example/scm/",
                "http://two.example:8080/",
                "hosted.example/",
                "",
            )
            + collection
        )

    def form_rows(self):
        def make_row(row_id):
            cells = {
                "server_url": self.url(
                    self.pick("Old", "Old", "Old", "new-org", "gone")
                )
                + self.pick("", "/", "//"),
                "target_url": self.url(
                    self.pick("new-org", "new-org", "new-org", "Old")
                )
                + self.pick("", "/"),
                "project_name": self.pick(*PROJECTS, "é $1 %.*", "unknown"),
                "target_project": self.pick(*PROJECTS, None, None, "T\\$0"),
                "repo_name": self.choice(REPOS),
                "target_repo": self.pick(*REPOS, None, "absent"),
                "branch_name": self.pick(*BRANCHES, None, None, "nowhere"),
                "recon_type": self.pick("git", "git", "git", "Git", "../up"),
                "node_point": self.pick(
                    "Source", "Target", "Source", "Target", "source"
                ),
                "tag": self.pick(
                    "w1", "w10", "x-w1", "w_1", "%", "s", "tags_w1", "é/:"
                ),
                "source_user": self.choice(NAMES[:2]),
                "target_user": self.choice(NAMES),
                **{
                    f"sheet_{n}": self.pick(
                        "commits", "tags", "source_code", "Tags", None
                    )
                    for n in range(1, 5)
                },
            }
            form = self.pick(*REQUIRED_COLUMNS, " git_scope")
            return {
                "row_id": row_id,
                "form": form,
                **{
                    column: add_noise(cells[column])
                    for column in FORM_COLUMNS
                    if column in cells
                },
            }

        def add_noise(value):
            if value is None or self.random() < 0.06:
                return self.pick(None, "", " \t", "\N{IDEOGRAPHIC SPACE}")
            return (
                self.pick("", "", " ", "\N{NO-BREAK SPACE}")
                + value
                + self.pick("", "", "\n", "\x85")
            )

        return [make_row(row_id) for row_id in self.sample(range(2**33), 260)]

    def api_pages(self):
        def make_element(resource, project):
            root = self.pick(project or "P", (project or "p").upper())
            element = {
                "id": self.pick("r1", "r2", "r3", "a;b;c", ";", ""),
                "name": self.choice(NAMES),
                **{
                    "projects": {"name": self.pick(*PROJECTS, "")},
                    "processes": {
                        "typeId": self.pick("t1", "t2", "t3", ""),
                        "name": self.pick("Agile", "SYS-tem é", "x", ""),
                    },
                    "users": {
                        "displayName": self.pick("ADA LUND", "Ada Lunt", "B", "Ø", ""),
                        "uniqueName": "u",
                    },
                    "shelvesets": {
                        "owner": {"displayName": self.pick("Bo", 3)},
                        "createdDate": "now",
                        "comment": "",
                    },
                    "repositories": {
                        "name": self.pick(*REPOS, ""),
                        "defaultBranch": self.pick("refs/heads/main", "Main"),
                    },
                    "properties": {
                        "name": "System.ProcessTemplateType",
                        "value": self.pick("t1", "t2", "t3", "t4", ""),
                    },
                    "tfvc_branches": {
                        "path": f"$/{project}{self.choice(BRANCH_PATH_SUFFIXES)}",
                        "name": self.pick("", "Main"),
                    },
                    "workitem_types": {
                        "name": self.choice(WORK_ITEM_TYPES),
                        "fields": [7, None, REFLECTED_ID_FIELD],
                    },
                    "nodes": {
                        "structureType": self.pick("area", "iteration"),
                        "path": root + self.choice(NODE_PATH_SUFFIXES),
                    },
                    "teams": {},
                }[resource],
            }
            if self.random() < 0.3:
                key = self.choice(list(element))
                element[key] = self.pick(
                    None, 7, True, [element[key]], {"a": 1}, json.dumps(element[key])
                )
            if self.random() < 0.15:
                del element[self.choice(list(element))]
            return (
                element
                if self.random() < 0.9
                else self.pick(None, 3, [element], json.dumps(element))
            )

        def make_page(page_id):
            collection_resources = ("projects", "processes", "users", "shelvesets")
            project_resources = ("repositories", "properties", "tfvc_branches", "nodes")
            resource = self.pick(
                *collection_resources,
                *project_resources,
                *project_resources,
                "workitem_types",
                "teams",
            )
            project_key = self.project()
            if self.random() < (0.8 if resource in collection_resources else 0.05):
                project_key["project"] = None
            elements = [
                make_element(resource, project_key["project"])
                for _ in range(self.randint(0, 5))
            ]
            body = json.dumps(
                {"count": 1, "value": elements}, ensure_ascii=self.pick(True, False)
            )
            if self.random() < 0.25:
                malformed_bodies = [
                    body[:-1],
                    body + "]",
                    body + "}",
                    f"{body},{body}",
                    f"[{body}]",
                    body.replace('"', "'"),
                ]
                body = self.pick(
                    *malformed_bodies,
                    json.dumps({"value": json.dumps(elements)}),
                    '{"Value": []}',
                    "<html>",
                    "",
                    None,
                )
            tokens = [None, None, "", "a", "b", "c", "d"]
            return {
                **project_key,
                **self.fetched(),
                "page_id": page_id,
                "resource": resource,
                "page_token": self.choice(tokens),
                "next_token": self.choice(tokens),
                "status": self.pick(*[200] * 12, 203, 500, None),
                "elapsed_ms": self.pick(None, *range(0, 900, 70)),
                "body": body,
            }

        return [make_page(page_id) for page_id in self.sample(range(2**33), 420)]

    def git_refs(self):
        def make_ref():
            tagger = self.pick(
                None,
                *[{"name": self.choice(NAMES), "date": self.choice(DATES[:7])}] * 4,
            )
            annotation = {
                "message": self.pick("m", None),
                "tagged_object_id": self.pick(*COMMITS, None),
                "tagged_by": tagger,
            }
            tag_refs = [
                f"refs/tags/{tag}" for tag in ("v1", "v2", "v3", "refs/tags/v1")
            ]
            return {
                **self.repository(),
                "name": self.pick(
                    *tag_refs,
                    "refs/heads/main",
                    "refs/heads/refs/heads/main",
                    "refs/pull/1",
                    "",
                    None,
                ),
                "object_id": self.pick(*COMMITS[:3], None),
                "peeled_object_id": self.pick(*COMMITS[:3], None, None, ""),
                "annotation": self.pick(annotation, annotation, annotation, None),
            }

        return self.listing(170, make_ref)

    def git_commits(self):
        def make_commit():
            author = {"name": self.pick(*NAMES, "", None), "date": self.choice(DATES)}
            return {
                **self.repository(),
                **self.fetched(),
                "branch": self.pick(*BRANCHES, None),
                "commit_id": self.pick(*COMMITS, "", None),
                "comment": self.pick("fix", "-12", "12\n", "a-b: c", "", None),
                "author": self.pick(author, author, author, None),
                "parents": self.pick(
                    None, *[self.some([*COMMITS, "", None, "unknown"], 3)] * 5
                ),
                "changed_paths": self.pick(None, *[self.some(GIT_PATHS, 6)] * 5),
            }

        return self.listing(600, make_commit)

    def git_items(self):
        def make_item():
            return {
                **self.repository(),
                "branch": self.pick(*BRANCHES, "uncommitted"),
                "path": self.choice(GIT_PATHS),
                "object_id": self.pick(*HASHES, "unsized", "", None),
                "git_object_type": self.pick("blob", "blob", "tree", "commit", None),
                "is_folder": self.pick(None, None, False, False, True),
            }

        item_without_path = {
            "collection": "lone",
            "project": "",
            "repo": "r",
            "branch": "b",
            "page": 0,
            "ordinal": 0,
        }
        return [*self.listing(1100, make_item), item_without_path]

    def git_blobs(self):
        return [
            {"object_id": object_id, "size": self.pick(0, 5, 5, 700, 2**33)}
            for object_id in [*HASHES, ""]
        ]

    def tfvc_path(self, project=None):
        return f"$/{project or self.choice(PROJECTS)}{self.choice(TFVC_PATH_SUFFIXES)}"

    def tfvc_items(self):
        def make_item():
            project_key = self.project()
            return {
                **project_key,
                "path": self.pick(
                    *[self.tfvc_path(project_key["project"])] * 20,
                    self.tfvc_path(),
                    "",
                    "Unnamed Branch/x",
                    "$",
                ),
                "is_folder": self.pick(None, None, False, True),
                "size": self.pick(None, 0, 4, 4, 9),
                "version": self.pick(
                    None, self.choice(NUMERIC_IDS), self.choice(NUMERIC_IDS)
                ),
            }

        return self.listing(420, make_item)

    def tfvc_changesets(self):
        def make_changeset():
            return {
                **self.project(),
                "changeset_id": self.choice(NUMERIC_IDS),
                "comment": self.pick("one", "two", "", None),
                "created_date": self.choice(DATES),
                "author": self.pick(
                    None, {"display_name": self.pick(*NAMES, "", None)}
                ),
            }

        return self.listing(350, make_changeset)

    def tfvc_changes(self):
        def make_change():
            return {
                **self.fetched(),
                "collection": self.choice(COLLECTIONS),
                "changeset_id": self.choice(NUMERIC_IDS),
                "ordinal": self.randrange(40),
                "change_type": self.choice(CHANGE_TYPES),
                "path": self.tfvc_path(),
                "source_path": self.pick(self.tfvc_path(), self.tfvc_path(), "", None),
                "content": self.choice(CONTENTS),
            }

        return self.unique(1100, make_change, "collection", "changeset_id", "ordinal")

    def fields(self, project):
        pools = {
            **FIELD_VALUES,
            **dict.fromkeys(
                REVISION_FIELDS[-2:],
                ["", "Sprint 1", *[project + suffix for suffix in NODE_PATH_SUFFIXES]],
            ),
        }
        return {
            name: self.pick(*pool, *pool, None)
            for name, pool in pools.items()
            if self.random() < 0.8
        }

    def relation(self):
        link_types = ["System.LinkTypes.Hierarchy-Reverse"] * 4 + [
            "System.LinkTypes.Related",
            "Hyperlink",
            None,
        ]
        linked_id = self.pick(*map(str, NUMERIC_IDS), "007", "999", "1" * 19, "5\n", "")
        commit_path = self.pick("%2F", "%2f").join(
            ["p", self.pick("r1", "r2", "r9", ""), self.pick(*COMMITS, "a%2Fb")]
        )
        size = self.pick(None, -1, 0, 480_000_000, 480_000_001)
        return self.pick(
            *[
                {
                    "rel": self.choice(link_types),
                    "url": f"https://one.example/_apis/wit/workItems/{linked_id}",
                }
            ]
            * 2,
            {
                "rel": "ArtifactLink",
                "url": self.pick(
                    *[f"vstfs:///Git/Commit/{commit_path}"] * 6,
                    "vstfs:///Other/1",
                    None,
                ),
            },
            {
                "rel": "ArtifactLink",
                "url": f"vstfs:///VersionControl/Changeset/{linked_id}",
            },
            {
                "rel": "AttachedFile",
                "name": self.pick("a.png", None),
                "resource_size": size,
            },
            None,
        )

    def work_items(self):
        def make_item():
            project_key = self.project()
            return {
                **project_key,
                "id": self.choice(NUMERIC_IDS),
                "rev": self.choice(REVS),
                "fields": self.pick(*[self.fields(project_key["project"])] * 15, {}),
                "relations": self.pick(
                    None,
                    *[
                        [self.relation() for _ in range(self.randint(0, 6))]
                        * self.pick(1, 2)
                    ]
                    * 5,
                ),
            }

        items = self.unique(200, make_item, "collection", "id", "rev")
        latest_items = {
            (row["collection"], row["id"]): row
            for row in sorted(items, key=lambda row: row["rev"])
        }
        for target_id, source in enumerate(
            self.choices(list(latest_items.values()), k=420), start=1000
        ):
            url_prefix = (
                f"{self.url(source['collection'])}/{source['project']}/_workitems/edit/"
            )
            reflected_id = self.pick(
                *[f"{url_prefix}{source['id']}"] * 9,
                f"{url_prefix}0{source['id']}",
                f"{url_prefix}{source['id']}\n",
                "",
            )
            target = {
                **make_item(),
                "collection": self.pick("new-org", "new-org", "Old"),
                "id": target_id,
            }
            items.append(
                {
                    **target,
                    "fields": {
                        **self.pick(target, source)["fields"],
                        REFLECTED_ID_FIELD: reflected_id,
                    },
                }
            )
        return items

    def work_item_revisions(self):
        def make_revision():
            project_key = self.project()
            return {
                **project_key,
                **self.fetched(),
                "id": self.choice(NUMERIC_IDS),
                "rev": self.choice(REVS),
                "work_item_type": self.pick("Bug", "Task", None),
                "changed_date": self.choice(DATES),
                "fields": {
                    name: value
                    for name, value in self.fields(project_key["project"]).items()
                    if name in REVISION_FIELDS
                },
            }

        return self.unique(500, make_revision, "collection", "id", "rev")

    def attachment_url(self):
        url_prefix = self.pick(
            "https://h", "HTTP://", "http://elsewhere?http://h", "http://é", "ftp://h"
        )
        return self.pick(
            *[f"{url_prefix}/_apis/WIT/attachments/{self.choice(ATTACHMENT_IDS)}.png"]
            * 9,
            None,
        )

    def attachment_uploads(self):
        def make_upload(upload_id):
            return {
                **self.fetched(),
                "upload_id": upload_id,
                "collection": self.choice(COLLECTIONS),
                "attachment_id": self.pick(*ATTACHMENT_IDS, "", None),
                "target_collection": self.choice(COLLECTIONS),
                "target_project": self.choice(PROJECTS),
                "status": self.pick(201, 201, 201, 500, None),
                "target_attachment_id": self.pick(*ATTACHMENT_IDS, "$1", "", None),
            }

        return self.choices([make_upload(upload_id) for upload_id in range(400)], k=500)

    def work_item_comments(self):
        def make_comment():
            return {
                **self.project(),
                "work_item_id": self.choice(NUMERIC_IDS),
                "ordinal": self.randrange(6),
                "text": self.pick(*MARKUP, None),
                "created_date": self.choice(DATES),
            }

        return self.unique(300, make_comment, "collection", "work_item_id", "ordinal")
