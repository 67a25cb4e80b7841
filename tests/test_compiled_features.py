"""Tests that generated code for building or scoring all features stays within the JVM's JIT method size limit."""

import pytest

from echosift.ml.features import build_feature_matrix
from tests.test_experiments import make_returns

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"


@pytest.mark.parametrize("chosen, expected", [(None, "8000"), ("20000", "20000")])
def test_sets_codegen_method_limit_unless_already_configured(spark, chosen, expected):
    session = spark.newSession()
    if chosen:
        session.conf.set(METHOD_LIMIT_SETTING, chosen)

    build_feature_matrix(make_returns(session, 4, label="'target'"), "row")

    assert session.conf.get(METHOD_LIMIT_SETTING) == expected
