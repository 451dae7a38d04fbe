"""Validate every catalogue query against its reference SQL, a brute-force implementation or its error bound."""

from contextlib import suppress
from itertools import product

import pytest

from gaugeloom.plans.catalogue import QUERIES
from tests.expectations import assert_expected


@pytest.fixture(scope="module")
def outcomes(request, run_ahead, spark, spark_as_if_large, awkward_dir, empty_dir):
    scenarios = {
        "as_if_large": (spark_as_if_large, awkward_dir),
        "awkward": (spark, awkward_dir),
        "empty": (spark, empty_dir),
    }
    with suppress(pytest.skip.Exception):
        scenarios["sample"] = spark, request.getfixturevalue("sample_dir")

    def check_query(case):
        (session, data_dir), query = scenarios[case[0]], QUERIES[case[1]]
        assert_expected(query, query(session, data_dir), data_dir)

    return run_ahead(check_query)


@pytest.mark.parametrize(
    "case",
    list(product(["as_if_large", "sample", "awkward", "empty"], QUERIES)),
    ids="-".join,
)
def test_query_returns_expected_result(request, outcomes, case):
    if case[0] == "sample":
        request.getfixturevalue("sample_dir")
    outcomes[case].result()
