"""Helpers that all corpus operators share."""

import os
from pathlib import Path

from ledgerflow.llm.text import map_batches

HELD = []


def _resident_mb() -> float:
    return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 2**20


class Rows:
    """Stands in for a DataFrame: hands back what a worker would run."""

    def mapInArrow(self, function, schema):
        return function


def test_tasks_give_back_the_memory_that_they_freed():
    def fill(batches):
        blocks = [b"%d" % i * 200 for i in range(100_000, 200_000)]
        # The last block stays, so the C library doesn't shrink its heap by itself.
        HELD.append(blocks[-1])
        yield from batches

    before = _resident_mb()
    assert list(map_batches(Rows(), fill, "n bigint")(iter([]))) == []
    assert _resident_mb() < before + 40
