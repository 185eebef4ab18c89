"""Filters that select the work items a job processes."""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from migration_lens.functions.fields import (
    ATTACHED_FILE,
    CLOSED_DATE,
    REFLECTED_ID,
    STATE,
    TYPE,
    field,
)
from migration_lens.functions.text import is_non_empty, fill_null


@dataclass(frozen=True, kw_only=True)
class Selection:
    """Filter conditions combined with AND. Unset conditions are ignored."""

    project: str | None = None
    ids: tuple[int, ...] = ()
    types: tuple[str, ...] = ()
    excluded_types: tuple[str, ...] = ()
    states: tuple[str, ...] = ()
    blank_fields: tuple[str, ...] = ()
    filled_fields: tuple[str, ...] = ()
    with_attachments: bool = False

    def condition(self) -> Column:
        """Build the filter predicate for ``work_items`` rows. It never evaluates to null."""
        predicates = [~is_non_empty(field(name)) for name in self.blank_fields]
        predicates += [is_non_empty(field(name)) for name in self.filled_fields]
        if self.project is not None:
            predicates.append(F.col("project") == self.project)
        if self.ids:
            predicates.append(F.col("id").isin(*self.ids))
        if self.types:
            predicates.append(field(TYPE).isin(*self.types))
        if self.excluded_types:
            predicates.append(~field(TYPE).isin(*self.excluded_types))
        if self.states:
            predicates.append(field(STATE).isin(*self.states))
        if self.with_attachments:
            predicates.append(F.array_contains("relations.rel", ATTACHED_FILE))
        return (
            fill_null(reduce(operator.and_, predicates), False)
            if predicates
            else F.lit(True)
        )


# Commonly used selections. "open" excludes the test and feedback work item types.
BUILTIN_SELECTIONS = {
    "open": Selection(
        blank_fields=(CLOSED_DATE,),
        excluded_types=(
            "Test Suite",
            "Test Plan",
            "Shared Steps",
            "Shared Parameter",
            "Feedback Request",
        ),
    ),
    "active": Selection(states=("Active",)),
    "reflected": Selection(filled_fields=(REFLECTED_ID,)),
    "unreflected": Selection(blank_fields=(REFLECTED_ID,)),
    "with_attachments": Selection(with_attachments=True),
}
