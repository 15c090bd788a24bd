"""File utilities that use the Hadoop FileSystem API to work on any storage Spark can read."""

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType


def create_file_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int = 0
) -> DataStreamReader:
    """Create a stream reader that processes each file once.

    ``files_per_batch`` limits the files per micro-batch; 0 means no limit. ``maxFileAge`` is
    increased because by default Spark silently ignores files more than a week older than the
    newest file seen, which often affects backfills.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "100000d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


class Files:
    """File operations using a session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = self._hadoop_class("Path")
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def _hadoop_class(self, name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{name}")

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def children(self, path: str) -> list[str]:
        """List the entry names visible to Spark in a directory; empty if it does not exist."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, path: str) -> int:
        """Return the total size of a directory in bytes."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def remove_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)

    def read(self, path: str) -> bytes | None:
        """Return the contents of a small file, or None if it does not exist."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return None
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, path: str, content: bytes) -> None:
        """Write a small file via a temp file and rename, so readers never see a partial write."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path(hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        rename_enum = self._hadoop_class("Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop_class("FileContext").getFileContext(
            fs.getUri(), self._conf
        )
        context.rename(temp_path, hadoop_path, options)
