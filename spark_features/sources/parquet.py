"""Reading and writing Parquet tables.

Reads keep the schema the files declare. Writes replace their target folder
through Spark's commit protocol: task output is staged and only committed
files become visible, so a rerun after a failed or stopped write leaves the
complete new output and nothing of the partial one.
"""

from __future__ import annotations

import os
import posixpath
import re
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_GLOB_SPECIALS = re.compile(r"([\\{}\[\]*?])")


class UnsafeOutputPathError(ValueError):
    """The output path would overwrite or nest inside an input path."""


def _escape_glob(path: str) -> str:
    return _GLOB_SPECIALS.sub(r"\\\1", path)


def read_table(
    spark: SparkSession,
    path: str | Sequence[str],
    *,
    glob: str | None = None,
    merge_schema: bool = False,
) -> DataFrame:
    """Read Parquet with the schema its files declare.

    ``glob`` keeps only the top-level entries of the folder ``path`` whose
    names match it (``"*.parquet"`` skips notes, logs, markers and
    sub-folders); a matching entry that is itself a folder is read whole.
    ``merge_schema`` unions the columns of all files by name, filling a
    column a file lacks with NULL; without it Spark takes the schema of one
    file and silently drops the columns only other files have.
    """
    paths = [path] if isinstance(path, str) else list(path)
    if glob is not None:
        paths = [posixpath.join(_escape_glob(p.rstrip("/")), glob) for p in paths]
    reader = spark.read
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(*paths)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Stack tables by column name, keeping every row.

    Columns are matched by name, never by position; a column one table lacks
    is NULL in its rows. The result has the first table's columns in order,
    then each new column in order of appearance. Nothing is shuffled.
    """
    if not dfs:
        raise ValueError("union_all needs at least one DataFrame")
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def _location(path: str) -> tuple[str, str]:
    """The store of a path ("" when the session's default decides) and its absolute, decoded path there.

    Paths reported by Spark are URIs with percent-escapes (a space is
    ``%20``); plain paths are taken literally. A pattern counts as the folder
    above its first wildcard.
    """
    uri = re.match(r"([A-Za-z][A-Za-z0-9+.-]+):(?://([^/]*))?(.*)", path)
    store, place = "", path
    if uri:
        scheme = re.sub(r"^s3[an]$", "s3", uri[1].lower())
        store, place = f"{scheme}://{uri[2] or ''}", unquote(uri[3]) or "/"
    place = re.split(r"/[^/]*[*?]", place, maxsplit=1)[0] or "/"
    if store in ("", "file://"):
        place = os.path.realpath(os.path.abspath(place))
    return store, posixpath.normpath(place)


def _nested(inner: str, outer: str) -> bool:
    return inner == outer or inner.startswith(outer.rstrip("/") + "/")


def check_output_path(output: str, inputs: Iterable[str]) -> None:
    """Refuse an output equal to, inside or containing any input path.

    Overwriting such a path would delete the data the job is reading before
    it has been read. The check runs before anything is deleted. A path
    without a scheme may lie in any store, so it is compared by its folders.
    """
    store, out = _location(output)
    for src in inputs:
        other, s = _location(src)
        if (store == other or not store or not other) and (_nested(out, s) or _nested(s, out)):
            raise UnsafeOutputPathError(
                f"output path {output!r} overlaps input path {src!r}; choose a separate folder"
            )


def write_table(
    df: DataFrame,
    path: str,
    *,
    mode: str = "overwrite",
    compression: str = "snappy",
    num_files: int | None = None,
    inputs: Iterable[str] | None = None,
) -> None:
    """Write ``df`` as Parquet to the folder ``path``.

    ``mode="overwrite"`` replaces whatever the folder held; missing parent
    folders are created. ``num_files`` spreads the rows round-robin over that
    many partitions, so reading and computing them stays parallel whatever the
    number of files; when overwriting, tiny inputs that left a file out are
    dealt again by ranges of row numbers, so the folder holds exactly
    ``num_files`` data files whenever there are that many rows.
    Without ``num_files`` the existing partitioning is kept and no shuffle is
    added. No index column is added.

    The output path is checked against ``inputs`` or, when not given, the
    files ``df`` reads and the folders holding them, before anything is
    deleted.
    """
    if num_files is not None and num_files < 1:
        raise ValueError(f"num_files must be at least 1, got {num_files}")
    if inputs is None:
        files = df.inputFiles()
        inputs = set(files) | {posixpath.dirname(f) for f in files}
    check_output_path(path, inputs)

    def save(frame: DataFrame) -> None:
        frame.write.mode(mode).option("compression", compression).parquet(path)

    if num_files is None:
        save(df)
        return
    save(df.repartition(num_files))
    if mode == "overwrite" and num_files > 1:
        written = df.sparkSession.read.parquet(path)
        if len(written.inputFiles()) < num_files and written.count() >= num_files:
            # Round-robin starts each input partition at its own offset, so when
            # every input partition holds fewer than num_files rows a target can
            # stay empty. Ranges of row numbers always have rows.
            order = "__spark_features_row"
            save(df.withColumn(order, F.monotonically_increasing_id()).repartitionByRange(num_files, order).drop(order))


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The Parquet data files Spark would read from the folder ``path``."""
    return list(spark.read.parquet(path).inputFiles())
