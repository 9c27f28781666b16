"""Read the drop folder where publishers upload their CSV files."""

from codecs import BOM_UTF8
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    substring_index,
    url_decode,
)

from outlay.plans.joins import lookup
from outlay.plans.totals import union_by_name
from outlay.session import few_listing_tasks
from outlay.sources.csv_files import LATIN_1, decode, is_csv, parse_files
from outlay.sources.filesystem import list_names, literal_path
from outlay.sources.hidden_files import (
    HIDDEN_CSV_FILES,
    HIDDEN_PREFIXES,
    read_hidden_files,
)
from outlay.sources.large_files import CHUNK_BYTES, parse_runs

# Hadoop's default local file system cannot open filenames that contain a colon.
_READER_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# A deliberately high estimate, used to convert a chunk size in bytes to a line count.
_BYTES_PER_LINE = 512


def source_filename() -> Column:
    """Return a ``filename`` column with the name of each row's source file."""
    # Spark percent-encodes the name but leaves plus signs, which decoding would turn into spaces.
    encoded_name = F.replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return url_decode(encoded_name).alias("filename")


@dataclass(frozen=True)
class DropFolder:
    """Reader for files of any name directly under ``path``. The listing is cached on first use.

    Each task parses up to about ``piece_bytes``, so large files are split across tasks.
    """

    spark: SparkSession
    path: str
    encoding: str = LATIN_1
    piece_bytes: int = CHUNK_BYTES
    filenames: Sequence[str] | None = None

    def only(self, filenames: Sequence[str]) -> "DropFolder":
        """Return a copy that reads only ``filenames``, without listing the rest of the folder."""
        return replace(self, filenames=sorted(set(filenames)))

    @cached_property
    def hidden_names(self) -> list[str]:
        """Names of the ``.csv`` files that Spark's built-in file sources cannot read."""
        if self.filenames is None:
            return list_names(self.spark, str(self.path), HIDDEN_CSV_FILES)
        return [
            name
            for name in self.filenames
            if self._is_hidden(name) and name.endswith(".csv")
        ]

    def listing(self) -> DataFrame:
        """Return ``(filename, size_bytes)`` for every file without reading its contents."""
        sizes_df = self._scan.select(
            source_filename(), col("length").alias("size_bytes")
        )
        empty_files_df = self._empty_files().withColumn("size_bytes", lit(0))
        return union_by_name(
            sizes_df, empty_files_df, *self._hidden(run_bytes=0)
        ).select(sizes_df.columns)

    def contents(self) -> DataFrame:
        """Return ``(filename, received_at, file_bytes)`` per file; empty files have no timestamp."""
        contents_df = self._scan.select(
            source_filename(),
            col("modificationTime").alias("received_at"),
            col("content").alias("file_bytes"),
        )
        empty_files_df = self._empty_files().withColumn("file_bytes", lit(b""))
        return union_by_name(
            contents_df, empty_files_df, *self._hidden(run_bytes=None)
        ).select(contents_df.columns)

    def parse(self) -> DataFrame:
        """Parse all ``.csv`` files into chunks. Files that fit in one chunk are not shuffled."""
        is_csv_file = is_csv(source_filename())
        is_large = col("_metadata.file_size") > self.piece_bytes
        small_files_df = self._scan.filter(is_csv_file & ~is_large).select(
            source_filename(), col("content").alias("file_bytes")
        )
        chunk_dfs = [parse_files(small_files_df, self.encoding), *self._hidden_pieces()]
        large_files_df = self._scan.filter(is_csv_file & is_large).select(
            source_filename()
        )
        if not large_files_df.isEmpty():
            # The text reader lists the files again, so exclude any added since the first listing.
            blocks_df = lookup(
                self._runs(is_csv_file & is_large), large_files_df, ["filename"], "semi"
            )
            # Spark's line reader strips a byte order mark regardless of the encoding.
            chunk_dfs.append(
                parse_runs(blocks_df, decode(lit(BOM_UTF8), self.encoding))
            )
        return union_by_name(*chunk_dfs)

    def parse_large(self) -> DataFrame:
        """Parse files known to be large into chunks. Only hidden files must end in ``.csv``."""
        return union_by_name(parse_runs(self._runs(lit(True))), *self._hidden_pieces())

    @cached_property
    def _scan(self) -> DataFrame:
        return self._read("binaryFile")

    def _is_hidden(self, name: str) -> bool:
        # A path that needs escaping goes through glob matching, which fails on a colon.
        path = f"{self.path}/{name}"
        return name.startswith(HIDDEN_PREFIXES) or (
            ":" in name and literal_path(path) != path
        )

    def _read(self, file_format: str, **options: str) -> DataFrame:
        paths = [str(self.path)]
        if self.filenames is not None:
            paths = [
                f"{self.path}/{name}"
                for name in self.filenames
                if not self._is_hidden(name)
            ]
        reader = self.spark.read.options(
            **options, **_READER_OPTIONS, pathGlobFilter="[!_.]*"
        )
        with few_listing_tasks(self.spark):
            return reader.load(list(map(literal_path, paths)), file_format)

    def _runs(self, file_filter: Column) -> DataFrame:
        # The text source passes bytes through undecoded, and numbers a split's lines in order.
        text = decode(col("value").cast("binary"), self.encoding)
        text_df = self._read("text", lineSep="\n").filter(file_filter)
        lines_df = text_df.select(
            source_filename(),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("line"),
            concat(text, lit("\n")).alias("text"),
            (octet_length("value") + 1).alias("line_bytes"),
            col("_metadata.file_size").alias("size_bytes"),
        )
        block_index = expr(
            f"line DIV {max(1, self.piece_bytes // _BYTES_PER_LINE):d}"
        ).alias("number")
        sorted_lines = sort_array(collect_list(struct("line", "text")))
        return lines_df.groupBy(
            "filename", struct("split", block_index).alias("run")
        ).agg(
            array_join(sorted_lines["text"], "").alias("text"),
            F.sum("line_bytes").alias("run_bytes"),
            F.max("size_bytes").alias("size_bytes"),
        )

    def _hidden(self, run_bytes: int | None) -> list[DataFrame]:
        if not self.hidden_names:
            return []
        return [
            read_hidden_files(self.spark, str(self.path), self.hidden_names, run_bytes)
        ]

    def _hidden_pieces(self) -> list[DataFrame]:
        text = decode("file_bytes", self.encoding).alias("text")
        block_dfs = [
            df.select("filename", "run", text) for df in self._hidden(self.piece_bytes)
        ]
        return list(map(parse_runs, block_dfs))

    def _empty_files(self) -> DataFrame:
        # A scan returns no rows for zero-byte files; they appear only in its input file list.
        # Convert that list to a DataFrame without leaving the JVM.
        jvm = self.spark._jvm
        uris = self.spark._jsparkSession.createDataset(
            jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
                self._scan._jdf.inputFiles()
            ),
            jvm.org.apache.spark.sql.Encoders.STRING(),
        )
        file_name = substring_index("value", "/", -1).alias("file_name")
        listed_df = DataFrame(uris.toDF(), self.spark).select(
            struct(file_name).alias("_metadata")
        )
        scanned_df = self._scan.select(source_filename())
        return listed_df.select(source_filename()).join(
            scanned_df, "filename", "left_anti"
        )
