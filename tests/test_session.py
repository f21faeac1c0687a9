from tallyhouse.session import TUNING_DEFAULTS, build_session
from tests.plan_shapes import settings

FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"


def test_applies_tuning_defaults(spark):
    assert {key: spark.conf.get(key) for key in TUNING_DEFAULTS} == TUNING_DEFAULTS


def test_preserves_explicit_config_override(spark):
    with settings(spark, {FORCE_SKEW_JOIN_KEY: "false"}):
        assert build_session().conf.get(FORCE_SKEW_JOIN_KEY) == "false"
