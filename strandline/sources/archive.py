"""Restore files archived in tables, as one row per file or one row per line, to a directory."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.runtime import get_parallelism, get_parallelism_for_size
from strandline.sources.files import partition_id_pattern, file_name_with_id
from strandline.sources.filesystem import create_folder, atomic_create_in_task

# The `id_pattern` for a directory written by `restore_lines`.
RESTORED_LINES_ID_PATTERN = partition_id_pattern("file_id")

# A multiple of four, so that every part of a well-formed FASTQ file starts on a record boundary.
LINES_PER_PART = 1 << 18


def restore_files(files: DataFrame, output_dir: str) -> None:
    """Write each row (`file_id`, `path`, `content`) as a file in the new directory `output_dir`.

    Each file name is prefixed with its ID and keeps its extension; read the directory with `FILE_NAME_ID_PATTERN`.
    Rows with null or empty content are skipped.
    """
    spark = files.sparkSession
    qualified_dir = create_folder(spark, output_dir)

    def write_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"], strict=True):
                with atomic_create_in_task(
                    f"{qualified_dir}/{name.as_py()}"
                ) as output_file:
                    output_file.write(content.as_py())
            yield batch.select(["name"])

    named_files_df = files.filter("length(content) > 0").select(
        file_name_with_id("path").alias("name"), "content"
    )
    written_df = named_files_df.repartition(get_parallelism(spark), "name").mapInArrow(
        write_batches, "name string"
    )
    written_df.write.format("noop").mode("append").save()


def restore_lines(lines_df: DataFrame, output_dir: str) -> None:
    """Write lines (`file_id`, `line_no`, `line`) in order under `output_dir`/file_id=<id>/.

    Large files are written in parallel as parts ordered by name; read them with `RESTORED_LINES_ID_PATTERN`.
    The lines are counted first to size the partitions, so that each task sorts about one part's worth of lines.
    """
    (
        lines_df.withColumn(
            "part", F.expr(f"greatest(line_no, 0) div {LINES_PER_PART}")
        )
        .repartition(
            get_parallelism_for_size(
                lines_df.sparkSession, lines_df.count(), LINES_PER_PART
            ),
            "file_id",
            "part",
        )
        .sortWithinPartitions("file_id", "part", "line_no")
        .select("file_id", "part", "line")
        .write.partitionBy("file_id", "part")
        .text(output_dir)
    )
