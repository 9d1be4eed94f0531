"""Jobs for reading, validating, chunking and writing sequence files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.analysis import contigs
from strandline.functions.paths import to_plain_text_path, is_gzip
from strandline.operators import chunking, records
from strandline.operators.running import fixed_block_sql
from strandline.queries.inputs import Workspace
from strandline.runtime import materialize
from strandline.sources import chunk_files, compressed, files, sequences
from strandline.sources.tables import load_table

_RECORD_COLUMNS = ("file_id", "record_no", "name", "description", "seq")


def read_fasta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived FASTA files to a directory and read one row per record."""
    return Workspace(spark, data_dir).fasta_files().select(*_RECORD_COLUMNS, "n_bytes")


def read_fastq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived FASTQ files to a directory and read one row per valid record."""
    return (
        Workspace(spark, data_dir)
        .fastq_files()
        .select(*_RECORD_COLUMNS, "qual", "n_bytes")
    )


def read_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records of all uploaded files, regardless of format, into one table with sequence ids."""
    workspace = Workspace(spark, data_dir)
    input_dir = workspace.restore(workspace.table("seq_files"))
    return sequences.read_sequences(
        spark, input_dir, "drop", workspace.path("rejects"), files.FILE_NAME_ID_PATTERN
    ).select(
        "seq_id", "file_id", "record_no", "format", "name", "description", "seq", "qual"
    )


def stage_compressed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompress the uploaded gzip files to a staging directory, and report the result or error for each file."""
    workspace = Workspace(spark, data_dir)
    return compressed.stage_compressed(
        workspace.table("seq_files").filter(is_gzip("path")), workspace.path("staged")
    ).drop("path")


def number_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered lines of the uploaded files that are not gzipped."""
    workspace = Workspace(spark, data_dir)
    uncompressed_files = (
        workspace.table("seq_files")
        .filter(~is_gzip("path"))
        .withColumn("path", to_plain_text_path("path"))
    )
    return files.read_numbered_lines(
        spark, workspace.restore(uncompressed_files), files.FILE_NAME_ID_PATTERN
    )


def group_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group FASTQ lines in fours and FASTA lines in pairs, based only on line position."""
    fastq_groups, fasta_groups = (
        records.group_lines(load_table(spark, data_dir, table), group_size).selectExpr(
            f"{group_size} AS n", "*"
        )
        for table, group_size in (("fastq_lines", 4), ("fasta_lines", 2))
    )
    return fastq_groups.unionByName(fasta_groups, allowMissingColumns=True)


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each FASTQ and FASTA record, and quarantine the lines of invalid records."""
    workspace = Workspace(spark, data_dir)
    fastq = records.assign_fastq_record_numbers(
        workspace.table("fastq_lines")
    ).withColumn("format", F.lit("fastq"))
    fasta = records.assign_fasta_record_numbers(
        workspace.table("fasta_lines")
    ).withColumn("format", F.lit("fasta"))
    record_lines = fastq.unionByName(fasta)
    validated_records = materialize(records.validate_records(record_lines))
    invalid_records = validated_records.filter("status != 'ok'").select(
        "format", "file_id", "record_no", "status"
    )
    record_lines.join(
        invalid_records, ["format", "file_id", "record_no"]
    ).write.parquet(workspace.path("quarantine"))
    return validated_records.drop("record_no")


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid FASTQ and FASTA record to a single line for line-oriented tools."""
    fastq = records.parse_fastq(
        records.renumber_lines(load_table(spark, data_dir, "fastq_lines"))
    )
    fasta = records.parse_fasta(load_table(spark, data_dir, "fasta_lines"))
    all_records = fastq.withColumn("format", F.lit("fastq")).unionByName(
        fasta.withColumn("format", F.lit("fasta"))
    )
    return records.flatten_records(all_records.filter("status = 'ok'")).select(
        "format", "file_id", "record_no", "record"
    )


def seq_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract FASTA header names and count their occurrences, since PAF identifies queries only by name."""
    return records.extract_header_names(load_table(spark, data_dir, "fasta_lines"))


def contig_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the record count, base count, N50 and base composition of each FASTA file."""
    return contigs.compute_contig_stats(load_table(spark, data_dir, "fasta_lines"))


def assign_chunks(spark: SparkSession, data_dir: str, n_chunks: int = 8) -> DataFrame:
    """Split each FASTA file at record boundaries into chunks of roughly equal byte size."""
    record_sizes = materialize(
        Workspace(spark, data_dir).contigs().select("file_id", "record_no", "n_bytes")
    )
    return chunking.assign_chunks(
        record_sizes,
        n_chunks,
        ["record_no"],
        by=["file_id"],
        block=fixed_block_sql("record_no"),
    )


def write_fasta(spark: SparkSession, data_dir: str, n_chunks: int = 32) -> DataFrame:
    """Write the reads as FASTA chunk files, and return the written lines."""
    workspace = Workspace(spark, data_dir)
    chunk_files.write_fasta(
        workspace.table("query_reads"),
        workspace.path("chunks"),
        n_chunks,
        workspace.path("rejects"),
    )
    return chunk_files.read_chunk_lines(spark, workspace.path("chunks"))


def write_fastq(spark: SparkSession, data_dir: str, n_chunks: int = 32) -> DataFrame:
    """Write the reads that have quality scores as FASTQ chunk files, and return the written lines."""
    workspace = Workspace(spark, data_dir)
    chunk_files.write_fastq(
        workspace.table("query_reads"),
        workspace.path("chunks"),
        n_chunks,
        workspace.path("rejects"),
    )
    return chunk_files.read_chunk_lines(spark, workspace.path("chunks"))
