import pytest

from lakezones.plans import  zone
from oracle import assert_same


def test_components_match_sql(spark, tables_odd):
    from lakezones.plans import social, social_sql
    assert_same(social.mention_graph_components_report(spark, tables_odd), tables_odd,
                social_sql.MENTION_GRAPH_COMPONENTS_SQL)


@pytest.mark.parametrize("which", ["mid", "odd"])
def test_daily_kpis_match_sql(spark, tables_mid, tables_odd, which):
    from lakezones.plans import kpis, kpis_sql
    tables = tables_mid if which == "mid" else tables_odd
    assert_same(kpis.daily_kpis_report(spark, tables), tables, kpis_sql.DAILY_KPIS_SQL)


@pytest.mark.parametrize("which", ["mid", "odd"])
def test_users_and_city_spend_match_sql(spark, tables_mid, tables_odd, which):
    from lakezones.plans import catalog, catalog_sql
    tables = tables_mid if which == "mid" else tables_odd
    assert_same(catalog.clean_users_table(spark, tables), tables, catalog_sql.CLEAN_USERS_SQL)
    assert_same(catalog.spend_by_city_report(spark, tables), tables, catalog_sql.SPEND_BY_CITY_SQL)
