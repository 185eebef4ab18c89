"""Tests for loading mapping documents and applying them end to end."""

import json

import pytest

from migration_lens import queries
from migration_lens.errors import InvalidSettings
from migration_lens.jobs.work_items import mapping_document_job
from migration_lens.mapping import Selection, load_mapping
from migration_lens.mapping.classic import read_classic
from tests.support import (
    to_multiset,
    run_sql_definition,
    collect_records,
    read_stored_table,
)


def make_work_item(item_id, project="P", **fields):
    system_fields = {f"System.{name}": value for name, value in fields.items()}
    return {
        "collection": "C",
        "project": project,
        "id": item_id,
        "rev": 1,
        "fields": system_fields,
    }


@pytest.mark.parametrize(
    ("document", "complaint"),
    [
        ([], "settings must be of type dict"),
        ({"field_map": []}, "unknown members: field_map"),
        ({"field_maps": [{"kind": "clone"}]}, r"field_maps\[0\].kind must be one of"),
        ({"field_maps": [{"kind": "copy", "source": "a"}]}, "target"),
        (
            {"field_maps": [{"kind": "skip", "target": "a", "apply_to": "Bug"}]},
            "apply_to must be of type list",
        ),
        (
            {
                "field_maps": [
                    {"kind": "merge", "sources": ["a"], "target": "a", "format": "{1}"}
                ]
            },
            "placeholder",
        ),
        ({"type_map": {"Bug": 1}}, "type_map.Bug must be of type str"),
        ({"max_revisions": True}, "must be of type int"),
        ({"max_revisions": -1}, "negative"),
        ({"areas": {"rules": [{"pattern": "(open"}]}}, "does not compile"),
        (
            {"areas": {"rules": [{"pattern": "(a)", "replacement": "$2"}]}},
            "does not fit",
        ),
        ({"Nonsense": 1}, "no known rule, only Nonsense"),
        (
            {"Description": "mine", "type_map": {"Bug": "Defect"}},
            "mix two layouts: Description",
        ),
        (
            {"Processors": [{"QueryBit": "AND [System.WorkItemType] <> 'Test Plan'"}]},
            "query text",
        ),
        ({"Processors": [{"NodeBasePaths": ["Team 1"]}]}, "base paths"),
        ({"Processors": [{"PrefixProjectToNodes": True}]}, "not prefixed"),
        ({"Processors": [{"Query": "AND [System.State] = 'Active'"}]}, "query text"),
        (
            {"Processors": [{"LinkMigration": True, "BuildFieldTable": False}]},
            r"BuildFieldTable in .*Processors\[0\]",
        ),
        (
            {"Processors": [{"UpdateCreatedBy": False, "WhatIf": True}]},
            "UpdateCreatedBy in .*, WhatIf in",
        ),
        (
            {"Processors": [{"$type": "TfsSharedQueryProcessorOptions"}]},
            "no job honours TfsSharedQueryProcessor",
        ),
        (
            {"Processors": [{"LinkMigration": True}, {"LinkMigration": False}]},
            "sets links to False",
        ),
        (
            {"Target": {"ReflectedWorkItemIdField": "Other.Marker"}},
            "ReflectedWorkItemIdField in settings.Target",
        ),
    ],
)
def test_invalid_documents_are_rejected_with_error_location(spark, document, complaint):
    with pytest.raises(InvalidSettings, match=complaint):
        load_mapping(spark, document)


def test_malformed_settings_file_fails_job_before_writing(spark, estate_of, tmp_path):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text('{"field_maps": [],}')
    with pytest.raises(InvalidSettings, match="not valid JSON"):
        mapping_document_job(spark, estate_of(), tmp_path / "out", str(settings_path))
    assert not (tmp_path / "out").exists()


def test_document_rules_are_applied_in_order(spark, estate_of, tmp_path):
    # All user names are fictional.
    settings_path = tmp_path / "settings.json"
    document = {
        "select": {"types": ["Bug"]},
        "clean": {"replacements": [{"pattern": "[^ -~]"}]},
        "type_map": {"Bug": "Defect"},
        "field_maps": [
            {
                "kind": "copy_many",
                "fields": {
                    "System.Title": "System.State",
                    "System.State": "System.Title",
                },
            },
            {
                "kind": "conditional",
                "apply_to": ["Bug"],
                "when": {"System.State": "New"},
                "then": {"System.State": "Open"},
            },
            {
                "kind": "to_tag",
                "apply_to": ["Bug"],
                "source": "System.State",
                "format": "was {0}",
            },
            {"kind": "skip", "apply_to": ["Bug"], "target": "System.Reason"},
        ],
        "areas": {
            "rules": [
                {"pattern": "^P.Old(.*)", "replacement": "{target_project}$1"},
                {"pattern": "Old"},
            ]
        },
        "user_fields": ["System.AssignedTo"],
    }
    settings_path.write_text(json.dumps(document))
    common_fields = {
        "Title": "té",
        "State": "New",
        "Reason": "r",
        "AreaPath": "P\\Old\\x",
        "CreatedBy": "Zoë",
    }
    estate = estate_of(
        form_rows=[
            {
                "row_id": 1,
                "form": "user_map",
                "source_user": "Zoë",
                "target_user": "Zoë Å",
            },
            {
                "row_id": 2,
                "form": "workitem_migration",
                "server_url": "h/C",
                "project_name": "P",
                "target_url": "h/T",
                "target_project": "Né$1",
            },
        ],
        work_items=[
            make_work_item(
                1,
                WorkItemType="Bug",
                AssignedTo='{"displayName": "Zoë"}',
                IterationPath="P\\1",
                **common_fields,
            ),
            make_work_item(
                2,
                "Unpaired",
                WorkItemType="Task",
                AssignedTo="Kit",
                Tags="a;a",
                **common_fields,
            ),
        ],
    )
    result_rows = collect_records(
        mapping_document_job(spark, estate, tmp_path, str(settings_path)).orderBy("id")
    )
    assert [(row["target_project"], row["selected"]) for row in result_rows] == [
        ("Né$1", True),
        ("Unpaired", False),
    ]
    assert result_rows[1]["changed_fields"] == [
        f"System.{name}" for name in ("AreaPath", "CreatedBy", "State", "Title")
    ]
    bug_fields, task_fields = (
        dict(row["fields"])
        for row in collect_records(
            read_stored_table(spark, tmp_path / "mapped_items").orderBy("id")
        )
    )
    expected_common = {"Title": "New", "CreatedBy": "Zo"}
    remapped_paths = {"AreaPath": "Né$1\\x", "IterationPath": "Né$1\\1"}
    assert (
        bug_fields
        == make_work_item(
            1,
            WorkItemType="Defect",
            AssignedTo="Zoë Å",
            State="Open",
            Tags="was New",
            **remapped_paths,
            **expected_common,
        )["fields"]
    )
    unchanged_fields = {
        "WorkItemType": "Task",
        "AssignedTo": "Kit",
        "Tags": "a;a",
        "Reason": "r",
    }
    assert (
        task_fields
        == make_work_item(
            2, State="t", AreaPath="Unpaired\\x", **unchanged_fields, **expected_common
        )["fields"]
    )


def test_empty_document_changes_only_node_path_roots(spark, any_estate, tmp_path):
    def get_non_path_fields(rows):
        return {
            (row["collection"], row["id"]): {
                name: value
                for name, value in row["fields"]
                if not name.endswith("Path")
            }
            for row in rows
        }

    mapping_document_job(spark, any_estate, tmp_path, {})
    mapped_rows = collect_records(read_stored_table(spark, tmp_path / "mapped_items"))
    assert get_non_path_fields(mapped_rows) == get_non_path_fields(
        run_sql_definition(any_estate, "current_items").to_pylist()
    )


def test_bundled_document_matches_standalone_mapping_queries(spark, any_estate):
    mapped_by_key = {
        (row["collection"], row["id"]): row
        for row in collect_records(mapping_document_job(spark, any_estate))
    }
    type_rows = run_sql_definition(any_estate, "field_value_maps").to_pylist()
    uncleaned_types = {
        (row["collection"], row["id"]): row["work_item_type"] for row in type_rows
    }
    assert {key: row["work_item_type"] for key, row in mapped_by_key.items()} == {
        key: name and name.encode("ascii", "ignore").decode()
        for key, name in uncleaned_types.items()
    }
    for user in run_sql_definition(any_estate, "user_map").to_pylist():
        if user["mapped"] and user["field"] == "System.AssignedTo":
            assert (
                mapped_by_key[user["collection"], user["id"]]["assigned_to"]
                == user["target_user"]
            )


def test_selections_filter_by_project_and_id_list(spark, estate_of):
    estate = estate_of(
        work_items=[
            make_work_item(1),
            make_work_item(2, ChangedDate="2024-01-01T00:00:00Z"),
            make_work_item(3),
            make_work_item(4, "Q"),
        ]
    )
    selections = {
        "listed": Selection(project="P", ids=(1, 2, 4)),
        "other": Selection(project="Q"),
    }
    assert to_multiset(
        queries.work_item_selection(spark, estate, selections)
    ) == to_multiset(
        [
            ("listed", "C", "P", 2, 1),
            ("listed", "C", "P", 1, 2),
            ("other", "C", "Q", 4, 1),
        ]
    )


def test_classic_config_loads_same_mapping_as_native_equivalent(spark):
    merge_options = {
        "sourceField1": "a",
        "sourceField2": "b",
        "targetField": "a",
        "formatExpression": "{0}{1}",
    }
    classic_config = {
        "Tools": {
            "WorkItemTypeMappingTool": {"Enabled": True, "Mappings": {"Bug": "Defect"}},
            "Fields": {
                "FieldMaps": [
                    {
                        "FieldMapType": "FieldtoFieldMap",
                        "ApplyTo": ["Bug"],
                        "sourceField": "a",
                        "targetField": "b",
                    },
                    {
                        "$type": "Some.Space.FieldMergeMapOptions",
                        "WorkItemTypeName": "*",
                        **merge_options,
                    },
                    {"$type": "TreeToTagMapConfig", "toSkip": 2, "timeTravel": 1},
                ]
            },
            "Nodes": {
                "Areas": {
                    "Filters": [" *\\A,*\\A\\**"],
                    "Mappings": {"^Old(.*)$": "New$1"},
                }
            },
            "Strings": {
                "MaxStringLength": 9,
                "Manipulators": [{"Pattern": "x"}, {"Enabled": False, "Pattern": "y"}],
            },
            "Users": {"Enabled": False, "IdentityFieldsToCheck": ["System.AssignedTo"]},
        },
        "Processors": [
            {
                "ReplayRevisions": True,
                "MaxRevisions": 5,
                "WorkItemIDs": [4],
                "WIQLQuery": "SELECT ...",
            }
        ],
    }
    native_config = {
        "select": {"ids": [4]},
        "clean": {"replacements": [{"pattern": "x"}], "max_length": 9},
        "type_map": {"Bug": "Defect"},
        "field_maps": [
            {"kind": "copy", "apply_to": ["Bug"], "source": "a", "target": "b"},
            {"kind": "merge", "sources": ["a", "b"], "target": "a", "format": "{0}{1}"},
            {"kind": "path_to_tags", "skip": 2},
        ],
        "areas": {
            "filters": ["*\\A", "*\\A\\**"],
            "rules": [{"pattern": "^Old(.*)$", "replacement": "New$1"}],
        },
        "max_revisions": 5,
    }
    with pytest.raises(InvalidSettings, match="query text"):
        load_mapping(spark, classic_config)
    assert load_mapping(spark, {**classic_config, "select": {}}) == load_mapping(
        spark, native_config
    )


def test_classic_config_processor_options_are_parsed(spark):
    options = {
        "LinkMigration": False,
        "AttachmentMaxSize": 5,
        "StopMigrationOnMissingAreaIterationNodes": False,
    }
    native_config = {
        "links": False,
        "max_attachment_bytes": 5,
        "on_missing_node": "skip",
        "final_type": False,
    }
    classic_config = {
        "Processors": [{**options, "SkipToFinalRevisedWorkItemType": False}]
    }
    assert load_mapping(spark, classic_config) == load_mapping(spark, native_config)


def test_every_option_of_an_enabled_processor_is_classified(spark):
    options = {"AttachRevisionHistory": True, "GenerateMigrationComment": False}
    migration_processor = {
        "$type": "WorkItemMigrationConfig",
        **options,
        "FilterWorkItemsThatAlreadyExistInTarget": False,
    }
    noop_options = {
        "UpdateCreatedDate": True,
        "WorkItemCreateRetryLimit": 5,
        "Enrichers": None,
    }
    classic_config = {
        "Tools": {
            "TfsAttachmentTool": {"MaxRevisions": 7},
            "TfsWorkItemLinkTool": {"Enabled": False},
        },
        "Processors": [
            {**migration_processor, **noop_options, "Novelty": 1},
            {"ObjectType": "TeamMigrationConfig", "MaxRevisions": 3},
            {"ObjectType": "TestPlansMigrationConfig", "Enabled": False, "Novelty": 2},
        ],
    }
    assert {
        finding.name: finding.fate for finding in read_classic(classic_config)[1]
    } == {
        **dict.fromkeys([*migration_processor, "MaxRevisions"], "read"),
        **dict.fromkeys(noop_options, "without effect"),
        **dict.fromkeys(["Novelty", "TeamMigrationConfig"], "refused"),
    }
    native_config = {
        "attach_history": True,
        "migration_comment": False,
        "skip_existing": False,
    }
    mapping = load_mapping(
        spark, {**classic_config, "ignore": ["novelty", "TeamMigrationConfig"]}
    )
    assert mapping == load_mapping(
        spark, {**native_config, "links": False, "max_attachment_bytes": 7}
    )


@pytest.mark.parametrize(
    ("tools", "name"),
    [
        ({"TfsTeamSettingsTool": {"Enabled": True}}, "TfsTeamSettingsTool"),
        ({"TfsUserMappingTool": {"UserMappingFile": "users.json"}}, "UserMappingFile"),
        (
            {"TfsChangeSetMappingTool": {"ChangeSetMappingFile": "changesets.csv"}},
            "ChangeSetMappingFile",
        ),
        (
            {
                "CommonEnrichersConfig": [
                    {"$type": "TfsNodeStructureOptions", "Novelty": 1}
                ]
            },
            "Novelty",
        ),
        (
            {
                "FieldMappingTool": {
                    "FieldMaps": [
                        {"$type": "FieldSkipMap", "targetField": "a", "AplyTo": "B"}
                    ]
                }
            },
            "AplyTo",
        ),
    ],
)
def test_unsupported_tool_and_field_map_options_are_rejected_by_name(
    spark, tools, name
):
    classic_config = {"CommonTools": tools, "Processors": [{"MaxRevisions": 2}]}
    with pytest.raises(InvalidSettings, match=f"no job honours {name} in"):
        load_mapping(spark, classic_config)
    assert load_mapping(spark, {**classic_config, "ignore": [name]}).max_revisions == 2


def test_tools_are_resolved_by_name_or_declared_type(spark):
    node_options = {
        "Areas": {"Filters": ["A"]},
        "ShouldCreateMissingRevisionPaths": True,
        "ReplicateAllExistingNodes": True,
    }
    classic_config = {
        "CommonTools": {
            "TfsNodeStructureTool": node_options,
            "WorkItemGitRepoMappingTool": {"Mappings": {"a": "b"}},
        },
        "CommonEnrichersConfig": [
            {"$type": "WorkItemTypeMappingToolOptions", "Mappings": {"Bug": "Defect"}}
        ],
    }
    native_config = {
        "areas": {"filters": ["A"]},
        "repository_map": {"a": "b"},
        "type_map": {"Bug": "Defect"},
    }
    assert load_mapping(spark, classic_config) == load_mapping(
        spark, {**native_config, "on_missing_node": "create", "all_nodes": True}
    )


def test_unused_rules_are_reported_with_zero_count(spark, estate_of):
    form_row = {
        "row_id": 1,
        "form": "workitem_migration",
        "server_url": "h/C",
        "project_name": "P",
        "target_url": "h/T",
    }
    items = [
        make_work_item(1, WorkItemType="Bug", Title="a", AreaPath="P"),
        make_work_item(2, Title="b"),
        make_work_item(3, "Unpaired", Title="c"),
    ]
    copy_rule = {"kind": "copy", "source": "System.Title", "target": "Custom.Title"}
    settings = {
        "type_map": {"Bug": "Defect", "Bugg": "Defect"},
        "field_maps": [
            copy_rule,
            {**copy_rule, "apply_to": ["SomeType"]},
            {**copy_rule, "target": "System.Title"},
        ],
        "areas": {"rules": [{"pattern": "^P"}, {"pattern": "P$"}]},
    }
    usage_df = queries.mapping_rule_usage(
        spark, estate_of(form_rows=[form_row], work_items=items), settings
    )
    unused_rules = [
        "clean",
        "type_map.Bugg",
        "field_maps[1]",
        "field_maps[2]",
        "areas.rules[1]",
    ]
    expected_counts = {
        "type_map.Bug": 1,
        "field_maps[0]": 2,
        "areas.rules[0]": 1,
        **dict.fromkeys(unused_rules, 0),
    }
    assert to_multiset(usage_df.select("rule", "item_count")) == to_multiset(
        expected_counts.items()
    )
