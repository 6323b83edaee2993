"""Cached job results shared across tests."""

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa

from wardhouse import catalog


class JobOutputCache:
    """Runs each job once per dataset. Planning dominates small jobs, so expected runs are prefetched concurrently."""

    def __init__(self, spark, folders, prefetch_keys: Iterable[tuple[str, str]]):
        self._spark, self._folders = spark, folders
        self._pool = ThreadPoolExecutor(max_workers=4)
        self._queued = {
            key: self._pool.submit(self._run, *key)
            for key in dict.fromkeys(prefetch_keys)
        }
        self._tables: dict[tuple[str, str], pa.Table] = {}

    def table(self, job: str, dataset: str) -> pa.Table:
        key = (job, dataset)
        if key not in self._tables:
            has_started = key in self._queued and not self._queued[key].cancel()
            self._tables[key] = (
                self._queued[key].result() if has_started else self._run(job, dataset)
            )
        return self._tables[key]

    def rows(self, job: str, dataset: str) -> list[dict]:
        return self.table(job, dataset).to_pylist()

    def tuples(self, job: str, dataset: str) -> list[tuple]:
        return [tuple(row.values()) for row in self.rows(job, dataset)]

    def close(self) -> None:
        self._pool.shutdown(cancel_futures=True)

    def _run(self, job: str, dataset: str) -> pa.Table:
        return catalog.jobs()[job](self._spark, self._folders[dataset]).toArrow()
