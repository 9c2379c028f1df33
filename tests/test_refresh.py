"""Refreshing the star schema: lasting keys, and the same content as a full build."""

from functools import reduce

import pytest

from saleslens import jobs
from saleslens.operators.enrich import enrich
from saleslens.plans import warehouse as wh
from saleslens.sources import current_lines as cl
from saleslens.sources.tables import read_category_rates, read_order_lines, read_state_tiers


def natural(name):
    columns = {"fact_sales": ["row_index"], "dim_date": ["full_date"], "dim_customer": ["customer_code"]}
    return columns.get(name) or wh.NATURAL_KEYS[name]


def keys(tables, name):
    """Surrogate key of each natural key."""
    rows = tables[name].select(wh.PRIMARY_KEYS[name], *natural(name)).collect()
    found = {tuple(r)[1:]: r[0] for r in rows}
    assert len(found) == len(rows) == len(set(found.values()))
    return found


def resolved(tables):
    """Every line with its measures and the attributes of its seven dimension rows, without surrogate keys."""
    wide = reduce(lambda fact, name: fact.join(
        tables[name].drop("_rows").withColumnsRenamed({c: f"{name}_{c}" for c in tables[name].columns if c != wh.PRIMARY_KEYS[name]}),
        wh.PRIMARY_KEYS[name]), wh.DIMENSIONS, tables["fact_sales"])
    return sorted(map(str, wide.drop(*[wh.PRIMARY_KEYS[n] for n in wh.DIMENSIONS]).collect()))


@pytest.fixture(scope="module")
def refreshed(spark, sf0001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("warehouse")
    first = read_order_lines(spark, sf0001).where("ingested_at < '2024-02-20'")
    early = enrich(cl.current_lines(first), read_category_rates(spark, sf0001), read_state_tiers(spark, sf0001))
    early = wh.store_in(str(folder))("early_lines", lambda: early)
    before = wh.star_schema(early, wh.store_in(f"{folder}/1"))
    after = wh.star_schema(jobs.enriched_table(spark, sf0001), wh.store_in(f"{folder}/2"), before)
    return folder, before, after


def test_keys_last(refreshed):
    _, before, after = refreshed
    for name in wh.TABLES:
        old, new = keys(before, name), keys(after, name)
        assert all(new[k] == old[k] for k in old if k in new)
        assert all(new[k] > max(old.values()) for k in new if k not in old) or name == "fact_sales"
        assert name == "fact_sales" or old.keys() <= new.keys()
    assert len(keys(after, "dim_product")) > len(keys(before, "dim_product"))


def test_content_is_that_of_a_full_build(spark, sf0001, refreshed):
    _, _, after = refreshed
    assert resolved(after) == resolved(jobs.star_tables(spark, sf0001, internal=True))
    assert wh.key_checks(after).where("NOT passed").isEmpty()


def test_a_second_refresh_changes_nothing(spark, sf0001, refreshed):
    folder, _, after = refreshed
    again = wh.star_schema(jobs.enriched_table(spark, sf0001), wh.store_in(f"{folder}/3"), after)
    for name in wh.TABLES:
        assert sorted(map(str, again[name].collect())) == sorted(map(str, after[name].collect()))
    assert all(r.rows_added == r.rows_removed == 0 for r in wh.refresh_summary(after, again).collect())


def test_keys_of_null_and_vanished_values(spark):
    known = spark.createDataFrame([(1, "a", None, 5), (2, None, None, 1), (7, "b", "x", 2)], "id long, k string, m string, _rows long")
    rows = spark.createDataFrame([("a", None, 9), (None, None, 3), ("c", None, 4), ("a", "x", 1)], "k string, m string, _rows long")
    found = {(r.k, r.m): (r.id, r._rows) for r in wh.lasting_keys(rows, ["k", "m"], "id", known).collect()}
    assert found == {("a", None): (1, 9), (None, None): (2, 3), ("b", "x"): (7, 0), ("a", "x"): (8, 1), ("c", None): (9, 4)}


def test_job_summary(spark, sf0001):
    rows = {r.table_name: r for r in jobs.refresh_star_schema(spark, sf0001).collect()}
    counts = {r.table_name: r.row_count for r in jobs.build_star_schema(spark, sf0001).collect()}
    assert set(rows) == set(wh.TABLES) and rows["fact_sales"].rows_added > 0
    for name, row in rows.items():
        assert row.rows_after == row.rows_before + row.rows_added - row.rows_removed
        assert row.rows_after >= counts[name] if name != "fact_sales" else row.rows_after == counts[name]
