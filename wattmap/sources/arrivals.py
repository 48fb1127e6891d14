"""Find the rows of input files that a job has not processed yet.

Progress is recorded per file (path, length and modification time) in a table
of the job's commit log, so a later file is found whatever dates its rows
carry, and files that are done are not read again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmap.sinks.commits import CommitLog

_FILE = ["file_path", "file_size", "file_modification_time"]


def files_of(table: DataFrame) -> DataFrame:
    """The files that hold the rows of a table read from files."""
    return table.select(*(F.col(f"_metadata.{c}") for c in _FILE)).distinct()


def fingerprint(*tables: DataFrame) -> str:
    """Changes when a file of the tables is added, changed or removed."""
    found = [files_of(t).agg(F.count("*"), F.bit_xor(F.xxhash64(*_FILE))).first() for t in tables]
    return str([tuple(r) for r in found])


@dataclass
class Arrivals:
    """``rows`` to process; ``restart`` is set if earlier results no longer hold.

    Commit ``files`` (a stored version) under the key ``files`` together with the results.
    """

    rows: DataFrame
    files: str | None
    restart: bool


def arrivals(log: CommitLog, table: DataFrame) -> Arrivals:
    """Rows of new files; all rows if there is no record yet, or a recorded file has changed or vanished."""
    version = log.store(files_of(table))
    files, known = log.spark.read.parquet(log.data_path(version)), log.read("files")
    if known is None or not known.join(files, _FILE, "left_anti").isEmpty():
        return Arrivals(table, version, True)
    new = [r["file_path"] for r in files.join(known, _FILE, "left_anti").select("file_path").collect()]
    # A filter on the file's path keeps the scan from opening any other file.
    return Arrivals(table.where(F.col("_metadata.file_path").isin(new)), version if new else None, False)
