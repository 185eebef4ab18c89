"""Track which keys of a classic configuration were read, so that none is silently ignored."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

KIND_MEMBERS = ("fieldmaptype", "processortype", "$type", "objecttype")
READ = "read"
WITHOUT_EFFECT = "without effect"
REFUSED = "refused"

# Lowercase keys that only affect connections, retries and console output.
IGNORED_MEMBERS = frozenset(
    """attachmentworkingpath description exportbasepath linkmigrationsaveeachasadded maxgracefulfailures
    pauseaftereachworkitem refname sourcename targetname workitemcreateretrylimit""".split()
)
# Lowercase keys for which the jobs support only one value, mapped to that value.
FIXED_VALUES = {
    "timetravel": 1,
    "updatecreatedby": True,
    "updatecreateddate": True,
    "updatelastchangeddate": True,
    "useoriginalchangeddate": True,
    "useoriginalcreateddate": True,
    "usecommonnodestructureenricherconfig": False,
    "whatif": False,
    "wiqlorderbit": "[System.ChangedDate] desc",
}


@dataclass(frozen=True)
class Finding:
    """What became of a member, or of a whole processor or tool: it was 'read', is 'without effect' or is 'refused'."""

    place: str
    name: str
    fate: str


class ConfigSection:
    """A JSON object wrapper that looks up values by lowercase key and records which keys were accessed."""

    def __init__(self, place: str, name: str, members: dict):
        self.place, self.name = place, name.lower()
        self._members = {key.lower(): (key, value) for key, value in members.items()}
        self._asked: set[str] = set()

    def __contains__(self, key: str) -> bool:
        return key in self._members

    def __iter__(self) -> Iterator[str]:
        return iter(self._members)

    def get(self, key: str, default: object = None) -> object:
        self._asked.add(key)
        return self._members[key][1] if key in self else default

    @property
    def enabled(self) -> bool:
        return self.get("enabled") is not False

    @property
    def is_tool(self) -> bool:
        """Whether this section configures a tool shared by all processors."""
        return self.name.endswith("tool") or self.name == "commonenrichersconfig"

    @property
    def declared_kind(self) -> str:
        """The section's declared type. For a tool, this falls back to the section name."""
        declared_kinds = [self.get(key) for key in KIND_MEMBERS if key in self]
        return (
            str(declared_kinds[0])
            if declared_kinds
            else self.place.rpartition(".")[2] if self.is_tool else ""
        )

    @property
    def kind(self) -> str:
        """The declared type in lowercase, without its namespace and standard prefix and suffixes."""
        return re.sub(
            r"^(.*\.)?(tfs)?|(map|processor|tool)?(config|options)?$",
            "",
            self.declared_kind.lower(),
        )

    def findings(self) -> Iterator[Finding]:
        """Yield the status of each key. An unread key is refused unless it is known not to affect the data."""
        for key, (original_key, value) in self._members.items():
            is_noop = key in IGNORED_MEMBERS or value in (
                None,
                "",
                [],
                {},
                FIXED_VALUES.get(key),
            )
            unread_status = WITHOUT_EFFECT if is_noop else REFUSED
            yield Finding(
                self.place, original_key, READ if key in self._asked else unread_status
            )


def iter_sections(
    value: object, place: str = "settings", name: str = ""
) -> Iterator[ConfigSection]:
    """Yield every object in parsed JSON in pre-order, skipping those nested in a disabled section."""
    if isinstance(value, list):
        for index, entry in enumerate(value):
            yield from iter_sections(entry, f"{place}[{index}]", name)
    elif isinstance(value, dict):
        yield (section := ConfigSection(place, name, value))
        if section.enabled:
            for key, entry in value.items():
                yield from iter_sections(entry, f"{place}.{key}", key)
