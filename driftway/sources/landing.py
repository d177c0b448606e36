"""Files in a landing folder, listed and read in tasks, whatever their names.

Spark's file sources pass over names that start with '_' or '.' and over empty files. Here tasks use the file system
themselves, through Arrow, which knows local folders, HDFS and the usual object stores. Only folder names, one level
after the other, steer the work; no list of files is kept in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftway.session import materialize

READ_BYTES = 16 << 20  # content handed on at once; a larger file is handed on alone
MOST_LISTERS = 200  # tasks that list the folders of one level
LISTED_ROWS = 50_000  # files handed on at once
FILES_PER_TASK = 5_000  # a file costs a task time by itself, however few bytes its name and content have
FILE = "path string, size bigint, modified bigint"


def _store(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder)


def spread_files(files: DataFrame, number: int) -> DataFrame:
    """``files``, at most ``number`` of them, dealt out evenly by path for steps that open or remove each one.

    Spark sizes tasks by bytes, and would put the names of a million files into a few.
    """
    return files.repartition(max(1, -(-number // FILES_PER_TASK)), "path")


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder``: its path in the folder, size and time of change in nanoseconds."""
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        store, base = _store(folder)
        for batch in batches:
            for path in batch["path"]:
                found = store.get_file_info(fs.FileSelector(f"{base}/{path}"))
                for at in range(0, len(found), LISTED_ROWS):
                    rows = [(f"{path}/{i.base_name}".lstrip("/"), i.size or 0, i.mtime_ns or 0, i.type == fs.FileType.Directory) for i in found[at:at + LISTED_ROWS]]
                    yield pd.DataFrame(rows, columns=["path", "size", "modified", "is_folder"])

    files, level = [], spark.createDataFrame([("",)], "path string")
    while folders := level.count():
        children = materialize(level.repartition(min(folders, MOST_LISTERS), "path").mapInPandas(listed, FILE + ", is_folder boolean"), "listed")
        files.append(children.where(~F.col("is_folder")).drop("is_folder"))
        level = children.where("is_folder").select("path")
    out = files[0]
    for f in files[1:]:
        out = out.unionByName(f)
    return out


def with_content(files: DataFrame, folder: str) -> DataFrame:
    """Add each file's ``content``; files that have gone since they were listed are left out."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = _store(folder)
        for batch in batches:
            rows, held = [], 0
            for row in batch.itertuples(index=False):
                try:
                    with store.open_input_stream(f"{base}/{row.path}") as f:
                        content = f.read()
                except FileNotFoundError:
                    continue
                rows.append((*row, content))
                held += len(content)
                if held >= READ_BYTES:
                    yield pd.DataFrame(rows, columns=[*batch.columns, "content"])
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=[*batch.columns, "content"])

    return files.mapInPandas(read, FILE + ", content binary")


def released_files(files: DataFrame, folder: str, release: Callable[[str], None] | None) -> DataFrame:
    """Hand each file's full path to ``release`` and say whether the file is still there (``source_left``).

    A file that changed since it was listed is kept. An error of ``release`` stops nothing: its file counts as left.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        store, base = _store(folder)
        for batch in batches:
            left = []
            for row in batch.itertuples(index=False):
                path = f"{base}/{row.path}"
                now = store.get_file_info(path)
                if release and now.type == fs.FileType.File and (now.size, now.mtime_ns) == (row.size, row.modified):
                    try:
                        release(path)
                    except Exception as error:
                        print(f"not released: {path}: {error}")
                left.append(store.get_file_info(path).type != fs.FileType.NotFound)
            yield batch.assign(source_left=left)

    return files.mapInPandas(run, FILE + ", source_left boolean")
