"""Session defaults fill unset settings only; explicit settings win."""

from claimlens.session import get_session


def test_defaults_do_not_override_startup_settings_and_extra_applies(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    same = get_session("again", extra={"spark.sql.adaptive.advisoryPartitionSizeInBytes": "33554432"})
    assert same is spark
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "33554432"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
