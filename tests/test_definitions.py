"""Check that each result expressible in SQL matches its SQL definition on the sample and edge-case estates."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from migration_lens import definitions
from migration_lens.cli import COMMANDS
from tests.support import to_multiset, run_sql_definition

COMMANDS_WITH_DEFINITIONS = [name for name in COMMANDS if name in definitions.names()]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected cases' Spark results. Small jobs leave most cores idle, so run them concurrently."""

    def run_command(name, folder):
        return COMMANDS[name](spark, folder).toArrow()

    case_params = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    selected_cases = [
        (params["name"], request.getfixturevalue(params["any_estate"]))
        for params in case_params
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_command, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", COMMANDS_WITH_DEFINITIONS)
def test_result_matches_sql_definition(results, any_estate, name):
    actual = results[name, any_estate].result()
    expected = run_sql_definition(any_estate, name)
    assert actual.column_names == expected.column_names
    assert expected.num_rows > 0
    assert to_multiset(actual) == to_multiset(expected)
