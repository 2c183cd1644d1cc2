"""The session settings the library's results depend on."""

from funnelcast.session import REQUIRED_CONF, configure


def test_configure_sets_utc_and_adaptive_execution(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    configure(spark)
    for key, value in REQUIRED_CONF.items():
        assert spark.conf.get(key) == value
