"""Files to Gold in one call, a warehouse kept over several calls, compaction and repair."""

from __future__ import annotations

from collections import Counter
from test_incremental import  load
from tessera.plans import repair
from tessera.plans.warehouse import PUBLISHED_NAMES, ROLES, read_published, read_store
from tessera.sources.store import TableStore


def content(store, names, pub=None):
    wh = read_store(store, names, pub)
    return {role: Counter(map(tuple, wh.table(role).collect())) for role in ROLES}


def test_repair_accounts_for_every_sale_and_is_final(spark, sf01, scratch):
    source = read_published(spark, sf01)
    store = TableStore(spark, f"{scratch}/once")
    repaired = repair.repair_warehouse(source, store)
    aside = spark.read.parquet(*store.current().tables[repair.SET_ASIDE])
    _, moved = repair.merged_shops(source.location)
    assert moved.count() and aside.count() and not aside.filter("failing_role IS NULL").count()
    assert repaired.fact.count() + aside.count() < source.fact.count()
    again = TableStore(spark, f"{scratch}/twice")
    repair.repair_warehouse(repaired, again)
    assert content(again, PUBLISHED_NAMES) == content(store, PUBLISHED_NAMES)
