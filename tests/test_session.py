"""Shared session helpers."""

import time
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

from covertlens.session import ship_package


def test_jobs_that_start_together_ship_the_package_once():
    shipped = []

    def add(archive):
        time.sleep(0.05)
        shipped.append(archive)

    spark = SimpleNamespace(sparkContext=SimpleNamespace(applicationId="several-jobs", addPyFile=add))
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(ship_package, [spark] * 8))
    assert len(shipped) == 1
