"""Helpers for feeding a table to a streaming job in micro-batches."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from duewatch.streaming.runner import Run


class FileFeed:
    """A source directory that receives files one at a time, with a `Run` that reads one file per micro-batch."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder / "feed"
        self.folder.mkdir(parents=True)
        self.run = Run(
            source=str(self.folder), store_dir=str(folder / "store"), batch_limit=1
        )

    def deliver(self, *batches: pa.Table) -> None:
        for batch in batches:
            index = len(list(self.folder.iterdir()))
            staging_path = self.folder / f"_{index}.parquet"
            pq.write_table(batch, staging_path)
            os.utime(staging_path, (1e9 + index, 1e9 + index))
            staging_path.rename(self.folder / f"{index}.parquet")


def split_into_batches(
    data_dir: str, table_name: str, order_by: str, count: int
) -> list[pa.Table]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by(order_by)
    batch_size = -(-table.num_rows // count)
    return [table.slice(index * batch_size, batch_size) for index in range(count)]
