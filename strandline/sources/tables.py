"""Schemas and loader for the tables in a data directory, each a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "index_shards": "shard_id bigint, shard_path string",
    "ref_targets": "target_id bigint, name string, description string, taxon string, shard_id bigint, seq string",
    "target_changes": (
        "change_id bigint, target_id bigint, op string, name string, shard_id bigint, seq string, "
        "changed_at timestamp_ntz"
    ),
    "query_reads": (
        "read_id bigint, sample string, name string, description string, seq string, qual string, "
        "sequenced_at timestamp_ntz"
    ),
    "fasta_lines": "file_id bigint, path string, line_no bigint, line string",
    "fastq_lines": "file_id bigint, path string, line_no bigint, line string",
    "seq_files": "file_id bigint, path string, content binary, modified_at timestamp_ntz",
    "run_chunks": (
        "chunk_id bigint, run_id bigint, chunk_path string, n_bytes bigint, log_prefix string, "
        "queued_at timestamp_ntz"
    ),
    "task_attempts": (
        "attempt_id bigint, run_id bigint, chunk_id bigint, shard_id bigint, worker string, "
        "started_at timestamp_ntz, ended_at timestamp_ntz, exit_code int, stderr string"
    ),
    "paf_lines": "attempt_id bigint, run_id bigint, shard_id bigint, line_no bigint, line string",
    "chain_hits": (
        "hit_id bigint, sample string, query_id bigint, qname string, qlen bigint, qstart bigint, "
        "qend bigint, strand string, target_id bigint, tname string, tlen bigint, tstart bigint, "
        "tend bigint, matchlen bigint, maplen bigint, cm int, s1 int, shard_id bigint, "
        "reported_at timestamp_ntz"
    ),
    "hit_labels": "hit_id bigint, correct int",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
