"""Import mapping rules from existing (classic) migration configurations.

Classic configs use PascalCase keys and nest their rules under tools and processors at varying
depths. Sections are therefore identified by their keys rather than their location, and disabled
sections are skipped. URLs and credentials are never read.

Every key of an enabled processor, tool or field map must be either parsed or known not to affect the data (see
``members``). Otherwise the config is rejected with an error naming the key. The same applies to processors and tools
that no job implements. Names in the top-level ``ignore`` list are accepted and have no effect.
"""

import re
from dataclasses import fields

from migration_lens.errors import InvalidSettings
from migration_lens.functions.fields import REFLECTED_ID
from migration_lens.mapping.document import Mapping
from migration_lens.mapping.members import (
    REFUSED,
    Finding,
    ConfigSection,
    iter_sections,
)

# Classic field map type (lower case, prefixes and suffixes stripped) -> native kind.
FIELD_MAP_KINDS = {
    "fieldtofield": "copy",
    "fieldtofieldmulti": "copy_many",
    "fieldskip": "skip",
    "fieldvalue": "value_map",
    "multivalueconditional": "conditional",
    "regexfield": "pattern_replace",
    "fieldmerge": "merge",
    "fieldtotag": "to_tag",
    "fieldtotagfield": "to_tag",
    "fieldvaluetotag": "to_tag",
    "treetotag": "path_to_tags",
    "treetotagfield": "path_to_tags",
}
# Classic field map key (lower case) -> native key.
MEMBER_ALIASES = {
    "applyto": "apply_to",
    "sourcefield": "source",
    "sourcefields": "sources",
    "targetfield": "target",
    "defaultvalue": "default",
    "valuemapping": "entries",
    "sourcetotargetmappings": "fields",
    "sourcefieldsandvalues": "when",
    "targetfieldsandvalues": "then",
    "pattern": "pattern",
    "replacement": "replacement",
    "formatexpression": "format",
    "donematch": "done_marker",
    "toskip": "skip",
}
# Classic migration flag (lower case) -> native option.
FLAG_ALIASES = {
    "skiptofinalrevisedworkitemtype": "final_type",
    "collapserevisions": "collapse_revisions",
    "linkmigration": "links",
    "attachmentmigration": "attachments",
    "attachmentmaxsize": "max_attachment_bytes",
    "maxattachmentsize": "max_attachment_bytes",
    "fixhtmlattachmentlinks": "repair_addresses",
    "attachrevisionhistory": "attach_history",
    "generatemigrationcomment": "migration_comment",
    "filterworkitemsthatalreadyexistintarget": "skip_existing",
    "replicateallexistingnodes": "all_nodes",
}
# Supported processor types, as spelled in classic configs, and the flags that each implies.
PROCESSORS = {
    **dict.fromkeys(
        (
            "",
            "workitemmigration",
            "workitemtracking",
            "workitemupdate",
            "workitemdelete",
        ),
        {},
    ),
    **dict.fromkeys(("nodestructuresmigration", "areaanditeration"), {}),
    **dict.fromkeys(
        ("attachementexportmigration", "attachementimportmigration"),
        {"attachments": True},
    ),
    "linkmigration": {"links": True},
}
# Supported tool types, as spelled in classic configs.
TOOL_KINDS = frozenset(
    """attachment changesetmapping fieldmapping gitrepository nodestructure revisionmanager stringmanipulator
    usermapping workitemfieldmapping workitemgitrepomapping workitemlink workitemtypemapping""".split()
)
# Tool name suffix -> the flag that is turned off when that tool is disabled.
TOOL_FLAGS = {"attachmenttool": "attachments", "workitemlinktool": "links"}
SKIP_MEMBERS = (
    "skiprevisionwithinvalidareapath",
    "skiprevisionwithinvaliditerationpath",
)
QUERY_MEMBERS = ("wiqlquery", "wiqlquerybit", "query", "querybit", "nodebasepaths")
MARKER_MEMBERS = ("ReflectedWorkItemIdField", "ReflectedWorkItemIDFieldName")


def is_classic(config: object) -> bool:
    return isinstance(config, dict) and any(name[:1].isupper() for name in config)


def from_classic(config: dict) -> dict:
    """Convert a classic config to the native settings format.

    Query text and base paths are not parsed, so a config that has either must define its conditions under a
    top-level ``select``, which may be empty. A config with no recognised rules is rejected.
    """
    settings, findings = read_classic(config)
    ignored = {name.lower() for name in config.get("ignore", [])}
    if unsupported := [
        finding
        for finding in findings
        if finding.fate == REFUSED and finding.name.lower() not in ignored
    ]:
        details = ", ".join(
            f"{finding.name} in {finding.place}" for finding in unsupported
        )
        raise InvalidSettings(
            f"no job honours {details}; remove them, or list their names under 'ignore'"
        )
    if not settings:
        raise InvalidSettings(
            f"the settings hold no known rule, only {', '.join(config)}"
        )
    return settings


def read_classic(config: dict) -> tuple[dict, list[Finding]]:
    """Return the parsed settings and a finding for each key of the enabled processors, tools and field maps."""
    if native_keys := sorted(
        config.keys() & {option.name for option in fields(Mapping)} - {"select"}
    ):
        classic_keys = ", ".join(name for name in config if name[:1].isupper())
        raise InvalidSettings(
            f"the settings mix two layouts: {classic_keys} stands beside {', '.join(native_keys)}"
        )
    settings = {"select": dict(config["select"])} if "select" in config else {}
    findings = []
    for section in iter_sections(config):
        is_processor = section.name == "processors"
        if not section.enabled:
            _merge_flags(
                settings,
                {
                    flag: False
                    for suffix, flag in TOOL_FLAGS.items()
                    if section.name.endswith(suffix)
                },
                section,
            )
        elif (is_processor and section.kind not in PROCESSORS) or (
            section.is_tool and section.kind not in TOOL_KINDS
        ):
            findings.append(Finding(section.place, section.declared_kind, REFUSED))
        else:
            if (
                any([section.get(key) for key in QUERY_MEMBERS])
                and "select" not in config
            ):
                raise InvalidSettings(
                    "query text and base paths are not read; state the conditions under 'select'"
                )
            _merge_section_rules(settings, section)
            _merge_flags(
                settings,
                _parse_flags(section)
                | (PROCESSORS[section.kind] if is_processor else {}),
                section,
            )
            findings += _find_unsupported_members(section)
            if is_processor or section.is_tool or section.name == "fieldmaps":
                findings += section.findings()
    return settings, findings


def _merge_section_rules(settings: dict, section: ConfigSection) -> None:
    if section.name == "fieldmaps":
        settings.setdefault("field_maps", []).append(_parse_field_map(section))
    elif section.name in ("areas", "iterations"):
        settings[section.name] = _parse_node_map(
            section.get("mappings"), section.get("filters")
        )
    elif section.kind == "workitemtypemapping":
        settings["type_map"] = section.get("mappings") or {}
    elif section.kind in ("gitrepository", "workitemgitrepomapping"):
        settings["repository_map"] = section.get("mappings") or {}

    for subsection in ("fieldmaps", "areas", "iterations"):
        # Mark these keys as read, since they are parsed as separate sections.
        section.get(subsection)
    if type_map := section.get("workitemtypedefinition"):
        settings["type_map"] = type_map
    if repository_map := section.get("gitrepomapping"):
        settings["repository_map"] = repository_map
    for kind in ("area", "iteration"):
        if rules := section.get(f"{kind}maps"):
            settings[f"{kind}s"] = _parse_node_map(rules, None)
    if "manipulators" in section:
        settings["clean"] = _parse_cleaning_rules(section)
    if identity_fields := section.get("identityfieldstocheck"):
        settings["user_fields"] = identity_fields
    if ids := section.get("workitemids"):
        settings.setdefault("select", {}).setdefault("ids", ids)


def _parse_flags(section: ConfigSection) -> dict:
    if section.get("prefixprojecttonodes"):
        raise InvalidSettings(
            "projects are not prefixed to nodes by a switch; state a rule for areas and iterations"
        )
    flags = {
        name: value
        for key, name in FLAG_ALIASES.items()
        if (value := section.get(key)) is not None
    }
    stop_on_missing, *skip_flags = map(
        section.get, ("stopmigrationonmissingareaiterationnodes", *SKIP_MEMBERS)
    )
    if stop_on_missing is not None or any(skip_flags):
        flags["on_missing_node"] = "stop" if stop_on_missing else "skip"
    if section.get("shouldcreatemissingrevisionpaths"):
        _merge_flags(flags, {"on_missing_node": "create"}, section)
    limit = section.get("maxrevisions")
    if section.get("replayrevisions") is False:
        flags["max_revisions"] = 1
    elif limit is not None:
        # The attachment tool uses this same key for its size limit.
        flags[
            (
                "max_attachment_bytes"
                if section.name.endswith("attachmenttool")
                else "max_revisions"
            )
        ] = limit
    return flags


def _merge_flags(settings: dict, flags: dict, section: ConfigSection) -> None:
    for name, value in flags.items():
        if settings.setdefault(name, value) != value:
            raise InvalidSettings(
                f"{section.place} sets {name} to {value}, but another section to {settings[name]}"
            )


def _find_unsupported_members(section: ConfigSection) -> list[Finding]:
    """Return findings for settings that are rejected in any section.

    Migrated items are identified by one fixed field, so using another would migrate them a second time. Changeset
    mapping files are not supported.
    """
    marker_values = dict.fromkeys(
        MARKER_MEMBERS, (None, REFLECTED_ID, REFLECTED_ID.rpartition(".")[2])
    )
    allowed_values = {**marker_values, "ChangeSetMappingFile": (None, "")}
    return [
        Finding(section.place, name, REFUSED)
        for name in allowed_values
        if section.get(name.lower()) not in allowed_values[name]
    ]


def _parse_field_map(section: ConfigSection) -> dict:
    rule = {
        name: value
        for key, name in MEMBER_ALIASES.items()
        if (value := section.get(key)) is not None
    }
    if "workitemtypename" in section:
        rule.setdefault("apply_to", [section.get("workitemtypename")])
    source_keys = sorted(key for key in section if re.fullmatch(r"sourcefield\d", key))
    if sources := list(filter(None, map(section.get, source_keys))):
        rule["sources"] = sources
    return {"kind": FIELD_MAP_KINDS.get(section.kind, section.declared_kind), **rule}


def _parse_node_map(mappings: dict | None, filters: list | None) -> dict:
    return {
        "rules": [
            {"pattern": pattern, "replacement": replacement}
            for pattern, replacement in (mappings or {}).items()
        ],
        "filters": [
            wildcard.strip() for entry in filters or [] for wildcard in entry.split(",")
        ],
    }


def _parse_cleaning_rules(section: ConfigSection) -> dict:
    steps = [
        step for step in iter_sections(section.get("manipulators")) if step.enabled
    ]
    return {
        "replacements": [
            {"pattern": step.get("pattern"), "replacement": step.get("replacement", "")}
            for step in steps
        ],
        "max_length": section.get("maxstringlength"),
    }
