"""Lineage cuts go when nothing needs them, and stay readable until then."""

import gc
import glob
import time

from ledgerflow.session import checkpoint_root, cut_lineage


def _folders(spark) -> set[str]:
    return set(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/*/rdd-*"))


def test_lineage_cuts_are_removed_after_use(spark):
    before = _folders(spark)
    kept, dropped = cut_lineage(spark.range(100)), cut_lineage(spark.range(50))
    made = _folders(spark) - before
    assert len(made) == 2
    del dropped
    deadline = time.time() + 60
    while len(made & _folders(spark)) > 1 and time.time() < deadline:
        gc.collect()
        spark._jvm.System.gc()
        time.sleep(0.5)
    assert len(made & _folders(spark)) == 1
    assert kept.count() == 100
