"""Directory and temporary storage utilities for the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

# Spark's readers skip names that start with an underscore, so table scans ignore staged files.
STAGING = "_unfinished"
# Outputs replaced by a rerun are backed up here. The job's operator is responsible for cleanup.
BACKUP = "_superseded"

_OVERWRITE_MARKER = "_replaced_on_rerun"


class Folder:
    """A directory accessed through the Hadoop FileSystem API, with paths relative to its root.

    Writes are atomic: data is written to a hidden staging path and then renamed into place, so
    readers never see a partial write.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path_class = self._java("org.apache.hadoop.fs.Path")
        self._fs = self._entry().getFileSystem(self._hadoop_conf)
        self._made: set[str] = set()

    @property
    def is_local(self) -> bool:
        """Whether the directory is on a local or mounted disk, rather than a store such as HDFS."""
        return self._fs.getUri().getScheme() == "file"

    def subfolder(self, name: str) -> "Folder":
        """Return a ``Folder`` for a subdirectory, which need not exist yet."""
        return Folder(self.spark, self.path(name))

    def path(self, name: str = "") -> str:
        """Return the full path of an entry, or of the root by default."""
        return f"{self.root}/{name}" if name else self.root

    def uri(self, name: str = "") -> str:
        """Return the path as a fully qualified, percent-encoded URI for non-Hadoop readers."""
        return self._fs.makeQualified(self._entry(name)).toUri().toASCIIString()

    def exists(self, name: str = "") -> bool:
        """Return whether an entry, or the root by default, exists."""
        return self._fs.exists(self._entry(name))

    def is_file(self, name: str = "") -> bool:
        """Return whether an existing entry, or the root by default, is a file."""
        return self._fs.getFileStatus(self._entry(name)).isFile()

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def names(self, subfolder: str = "") -> list[str]:
        """List a subdirectory's non-hidden entries in sorted order; empty if it doesn't exist."""
        if not self.exists(subfolder):
            return []
        # Concatenate in the JVM: one Py4J call per entry takes seconds for thousands of entries.
        statuses = self._fs.listStatus(self._entry(subfolder))
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        basenames = (path.rpartition("/")[2] for path in listing.split("\0") if path)
        return sorted(name for name in basenames if not name.startswith(("_", ".")))

    def make(self, subfolder: str = "") -> str:
        """Create a subdirectory if it doesn't exist, and return its path."""
        if not self.exists(subfolder):
            self._fs.mkdirs(self._entry(subfolder))
            self._made.add(subfolder)
        return self.path(subfolder)

    def move(self, source: str, target: str) -> None:
        """Atomically rename an entry. May overwrite an existing file, but never a directory."""
        source_path = self._entry(source)
        target_path = self._entry(target)
        if not self._fs.exists(target_path):
            self._fs.mkdirs(target_path.getParent())
            if not self._fs.rename(source_path, target_path):
                raise OSError(
                    f"could not rename {self.path(source)} to {self.path(target)}"
                )
        elif self.is_file(target):
            rename_option = self._java("org.apache.hadoop.fs.Options$Rename")
            options = self.spark.sparkContext._gateway.new_array(rename_option, 1)
            options[0] = rename_option.OVERWRITE
            context = self._java("org.apache.hadoop.fs.FileContext")
            context.getFileContext(self._fs.getUri(), self._hadoop_conf).rename(
                self._fs.makeQualified(source_path),
                self._fs.makeQualified(target_path),
                options,
            )
        else:
            raise FileExistsError(self.path(target))
        if any(str(parent) in self._made for parent in PurePosixPath(source).parents):
            self._made.add(target)

    def swap_in(self, staging_dir: str, old_names: Sequence[str]) -> None:
        """Move the old entries to a hidden backup directory, then move staged entries into place."""
        backup_dir = f"{BACKUP}/{uuid.uuid4().hex}"
        for name in old_names:
            self.move(name, f"{backup_dir}/{name}")
        for name in self.names(staging_dir):
            self.move(f"{staging_dir}/{name}", name)

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, overwriting it if it exists."""
        staging_file = self.draft_name()
        stream = self._fs.create(self._entry(staging_file), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(staging_file, name)

    def write_table_once(self, name: str, df: DataFrame) -> None:
        """Write a DataFrame to a Parquet subdirectory, unless a previous attempt committed it."""
        if not self.exists(name):
            staging_dir = self.draft_name()
            df.write.parquet(self.path(staging_dir))
            self.move(staging_dir, name)
            self._made.add(name)

    def read_table(self, schema: str) -> DataFrame:
        """Read the committed ``<column>=<value>`` partitions as a table; empty if there are none."""
        return self.spark.read.schema(schema).parquet(self.make())

    def discard_own(self, name: str) -> None:
        """Delete a subdirectory only if this instance created it."""
        if name and name in self._made:
            self._made.remove(name)
            self._fs.delete(self._entry(name), True)

    @staticmethod
    def draft_name() -> str:
        """Return a unique relative staging path that is hidden from readers."""
        return f"{STAGING}/{uuid.uuid4().hex}"

    def _entry(self, name: str = ""):
        return self._path_class(self.path(name))

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, **options
) -> DataFrame:
    """Stream existing and new Parquet files from a directory, or stream a single file."""
    if Folder(spark, path).is_file():
        # The file source requires a directory or glob, so convert a single file's path to a glob.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if root is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="riskstream-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(root)
    return root


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark).rstrip('/')}/{_make_unique_name(purpose)}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[Folder]:
    """Yield a temporary subdirectory of the shared directory and delete it on exit."""
    shared_root = Folder(spark, get_shared_root(spark))
    name = _make_unique_name(purpose)
    try:
        yield Folder(spark, shared_root.make(name))
    finally:
        shared_root.discard_own(name)


def write_and_read(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame as a Parquet table and read it back.

    Output from a previous call is replaced only after the new write completes. Raises
    ``FileExistsError`` if the directory is non-empty and was not written by this function.
    """
    folder = Folder(df.sparkSession, path)
    existing_names = folder.names()
    staging_dir = folder.draft_name()
    if existing_names and not folder.exists(_OVERWRITE_MARKER):
        raise FileExistsError(
            f"{path} holds files that no earlier run of this job wrote"
        )
    folder.make(_OVERWRITE_MARKER)
    df.write.partitionBy(*partition_by).parquet(folder.path(staging_dir))
    folder.swap_in(staging_dir, existing_names)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def _make_unique_name(purpose: str) -> str:
    return f"{purpose}-{uuid.uuid4().hex}"
