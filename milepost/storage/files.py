"""Operations on small files in any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._as_path(str(path))
        self._file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._folder = self._file_system.makeQualified(hadoop_path)
        self.path: str = self._folder.toString()

    def depth(self) -> int:
        """Return this directory's depth below the file system root."""
        return self._folder.depth()

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        matches = self._file_system.globStatus(self._child(pattern)) or []
        return [match.getPath().toString() for match in matches]

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. Fail if it already exists."""
        temp_path = self._child(f"{name}.{uuid4().hex}.unfinished")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._file_system.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def _child(self, name: str):
        return self._as_path(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A temporary directory for this run, with a unique random name under `parent`."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/milepost-{uuid4().hex}")

    def discard(self) -> None:
        self._file_system.delete(self._folder, True)


def input_files(df: DataFrame) -> DataFrame:
    """Return the `path` of each input file of `df`, keeping the file list in the JVM.

    A scan cannot be used because Spark skips zero-byte files.
    """
    spark = df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    ).toDF("path")
