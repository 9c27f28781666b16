"""Parse source files archived in a ``(filename, file_bytes)`` table rather than in a folder."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit, posexplode, regexp_extract_all

from outlay.plans.partitions import repartition_for_fanout
from outlay.sources.csv_files import LATIN_1, decode, is_csv, parse_files
from outlay.sources.large_files import CHUNK_BYTES, parse_runs


def parse_archive(
    files_df: DataFrame, encoding: str = LATIN_1, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Parse ``.csv`` files into chunks of up to about ``piece_bytes``, distributed across tasks."""
    is_large = length("file_bytes") > piece_bytes
    chunks_df = parse_files(files_df.filter(~is_large), encoding)
    large_files_df = files_df.filter(is_large & is_csv("filename"))
    if large_files_df.isEmpty():
        return chunks_df
    block_pattern = lit(rf"(?s).{{1,{piece_bytes}}}+[^\n]*+\n?")
    text_blocks = regexp_extract_all(decode("file_bytes", encoding), block_pattern, 0)
    blocks_df = large_files_df.select(
        "filename", posexplode(text_blocks).alias("run", "text")
    )
    return chunks_df.unionByName(
        parse_runs(repartition_for_fanout(blocks_df, "filename", "run"))
    )
