"""Rule files from a folder to synced policies: order, refusals, several files and lasting state."""

from __future__ import annotations

import datetime as dt

from rowguard.plans.sync import SyncState, sync
from rowguard.plans.sync_jobs import sync_rule_files
from tests.rules_data import RUN_1, V1, rules, targets

HEADER = "Proyecto,Dataset,Tabla,Usuario,Dimension_1,Condicion_1,Dimension_2,Condicion_2\n"


def _csv(*lines: str) -> bytes:
    return (HEADER + "".join(f"{x}\n" for x in lines)).encode()


def test_rule_files_are_synced_in_turn_on_lasting_state(spark, tmp_path):
    at = lambda hours: dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours)
    ana, bo = "demo,tpch,customer,ana,c_nationkey,= 1,,", "demo,tpch,orders,bo,o_totalprice,> 5,,"
    files = [
        (1, "b.csv", at(2), _csv(ana, bo)), (2, "a.csv", at(1), _csv(ana)), (3, "c.txt", at(3), b"x"),
        (4, "d.csv", at(4), _csv("demo,tpch,customer,ana,,,,")), (5, "e.csv", at(5), _csv("demo,tpch,orders,eve,nope,= 1,,", bo)),
    ]
    uploads = spark.createDataFrame([(*f[:3], bytearray(f[3])) for f in files], "upload_id bigint, object_name string, uploaded_at timestamp, content binary")
    log = sync(SyncState(spark, str(tmp_path / "old")), rules(spark, V1), targets(spark), RUN_1)
    old = SyncState(spark, str(tmp_path / "old"))
    state = SyncState(spark, str(tmp_path / "new"), old.catalog.read(), old.audit.read())
    assert log.batch_id == 1
    got = {r.upload_id: tuple(r)[1:] for r in sync_rule_files(state, uploads, targets(spark), RUN_1).collect()}
    assert got == {
        2: (None, 2, 2, 1, 1, 5, 0),
        1: (None, 3, 3, 2, 1, 0, 1),
        3: ("unsupported", None, 0, 0, 0, 0, 0),
        4: (None, None, 1, 0, 0, 0, 0),
        5: (None, 4, 1, 1, 0, 1, 1),
    }
    assert state.audit.batches() == [2, 3, 4] and state.audit.read().where("batch_id = 1").count() == 5
    again = sync_rule_files(state, uploads.where("upload_id = 1"), targets(spark), RUN_1 + dt.timedelta(days=1)).collect()
    assert [tuple(r) for r in again] == [(1, None, 5, 1, 2, 1, 0, 1)]


def test_new_tables_at_the_same_time_are_another_run(spark, tmp_path):
    state = SyncState(spark, str(tmp_path))
    assert sync(state, rules(spark, V1), targets(spark, ("customer",)), RUN_1).batch_id == 1
    assert sync(state, rules(spark, V1), targets(spark), RUN_1).batch_id == 2
    assert {r.tabla for r in state.catalog.read().collect()} == {"customer", "orders", "supplier"}
    assert sync(state, rules(spark, V1), targets(spark), RUN_1).batch_id == 2
