"""Reading landed feeds.

Landed data reaches the platform in two shapes:

* landed tables: one Parquet table per feed that already carries ``source_file``
  and ``landed_at`` for every row (the form a landing zone keeps after files are
  collected); read with ``read_landed``;
* raw JSON and CSV files, read line by line with ``cobbler.sources.raw_files``.

Both are read with the feed's fixed schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobbler.session import use_utc
from cobbler.sources.feeds import Feed


class Landed:
    """Access to the landed tables under one root folder (``<root>/<table>.parquet``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = use_utc(spark)
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def stream_path(self, table: str) -> str:
        """Path a file stream watches: the table's folder, or a glob matching its one file.

        A file stream lists a folder; a table kept as a single Parquet file is
        watched through a glob that matches only that file.
        """
        path = self.path(table)
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
            return path[:-1] + f"[{path[-1]}]"
        return path

    def stream(self, table: str, schema, max_files: int | None = None) -> DataFrame:
        """New files of a landed table as a stream, read with its fixed schema.

        ``max_files`` cuts a backlog into batches of at most that many files.
        """
        reader = self.spark.readStream.schema(schema)
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.parquet(self.stream_path(table))

    def feed(self, feed: Feed) -> DataFrame:
        """All landed rows of a feed, in the feed's declared column order."""
        df = self.table(feed.landed)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in feed.landed_schema.fields])
