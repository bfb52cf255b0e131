"""File-system steps on the file system Spark uses for a path (HDFS, object store or local)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def shared_uri(spark: SparkSession, path: str) -> str:
    """The full URI of a path, in the form that file libraries outside Spark also read."""
    p, fs = _fs(spark, path)
    uri = fs.makeQualified(p).toString()
    return uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file:///") else uri


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    p, fs = _fs(spark, path)
    fs.mkdirs(p)


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Files directly inside a folder, sorted; none if it doesn't exist."""
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(p) if s.isFile())


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Data files directly inside a folder (names not starting with '_' or '.'), sorted."""
    return [f for f in list_files(spark, folder) if not basename(f).startswith(("_", "."))]


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Folders directly inside a folder, sorted; none if it doesn't exist."""
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory())


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move one file; atomic on HDFS and local file systems."""
    s, fs = _fs(spark, src)
    d, _ = _fs(spark, dst)
    return bool(fs.rename(s, d))


def delete(spark: SparkSession, path: str) -> bool:
    """Remove a file or folder that the calling job made in the same run."""
    p, fs = _fs(spark, path)
    return bool(fs.delete(p, True))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file (overwriting)."""
    p, fs = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
    )
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def basename(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]
