"""Load the tables in a data directory and prepare them as job inputs."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strandline.operators.records import parse_fasta
from strandline.runtime import run_concurrently, new_scratch_path
from strandline.settings import DEFAULT_SCHEME, SeedScheme
from strandline.sources.archive import (
    RESTORED_LINES_ID_PATTERN,
    restore_files,
    restore_lines,
)
from strandline.sources.filesystem import write_json, atomic_write_if_absent
from strandline.sources.index_store import (
    StoredIndex,
    has_index,
    read_index,
    write_index,
)
from strandline.sources.sequences import read_fasta, read_fastq
from strandline.sources.tables import load_table
from strandline.streaming.feeds import replay_as_stream

log = logging.getLogger(__name__)

REPLAY_BATCHES = 3


class Workspace:
    """A job's access to its input data directory, with a dedicated directory for all of its output.

    Output goes to a new directory under the shared scratch directory. To resume a stopped job, pass its `output_dir`.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = output_dir or new_scratch_path(spark, "job")
        log.info("This job writes to %s", self.folder)

    def path(self, name: str) -> str:
        """Return the path of `name` in the job's output directory."""
        return f"{self.folder}/{name}"

    def report(self, name: str, metrics: Mapping[str, object]) -> None:
        """Log job metrics and write them to `<name>.json` in the output directory."""
        log.info("%s: %s", name, metrics)
        write_json(self.spark, self.path(f"{name}.json"), metrics)

    def table(self, name: str) -> DataFrame:
        """Load a table from the data directory."""
        return load_table(self.spark, self.data_dir, name)

    def store_index(
        self, scheme: SeedScheme = DEFAULT_SCHEME, keep_bases: bool = False
    ) -> str:
        """Build and write the `ref_targets` index unless this job already has one, and return its path."""
        if not has_index(self.spark, self.path("index")):
            write_index(
                self.table("ref_targets"),
                self.path("index"),
                scheme,
                keep_bases=keep_bases,
            )
        return self.path("index")

    def stored_index(
        self, scheme: SeedScheme = DEFAULT_SCHEME, keep_bases: bool = False
    ) -> StoredIndex:
        """Load the `ref_targets` index, building and writing it first if needed."""
        return read_index(self.spark, self.store_index(scheme, keep_bases))

    def contigs(self) -> DataFrame:
        """Return the valid FASTA records in `fasta_lines`."""
        return parse_fasta(self.table("fasta_lines")).filter("status = 'ok'")

    def fasta_files(self, tiled: bool = False) -> DataFrame:
        """Restore the files in `fasta_lines` to a directory and read their records, quarantining invalid ones."""
        restore_lines(self.table("fasta_lines"), self.path("input"))
        return read_fasta(
            self.spark,
            self.path("input"),
            "drop",
            self.path("rejects"),
            RESTORED_LINES_ID_PATTERN,
            tiled,
        )

    def fastq_files(self, with_qualities: bool = True) -> DataFrame:
        """Restore the files in `fastq_lines` to a directory and read their records, quarantining invalid ones."""
        restore_lines(self.table("fastq_lines"), self.path("input"))
        input_dir = self.path("input")
        rejects_path = self.path("rejects")
        return read_fastq(
            self.spark,
            input_dir,
            "drop",
            rejects_path,
            RESTORED_LINES_ID_PATTERN,
            with_qualities,
        )

    def restore(self, files: DataFrame) -> str:
        """Restore `seq_files` rows to a directory and return its path. Rows with null or empty content are quarantined."""
        empty_files = files.filter("nvl(length(content), 0) = 0").selectExpr(
            "file_id", "path", "'no_content' AS reason"
        )
        run_concurrently(
            self.spark,
            lambda: atomic_write_if_absent(
                self.spark, self.path("input"), partial(restore_files, files)
            ),
            lambda: atomic_write_if_absent(
                self.spark, self.path("rejects/uploads"), empty_files.write.parquet
            ),
        )
        return self.path("input")

    def stream(self, name: str) -> DataFrame:
        """Replay a table from the data directory as a stream of micro-batches."""
        return replay_as_stream(self.table(name), self.path("feed"), REPLAY_BATCHES)
