"""Tests for reading and writing files on disk. All contents, including corrupt data, are synthetic."""

import codecs
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from strandline.operators.tiles import concat_bases_sql
from strandline.runtime import write_out
from strandline.sources import framing, sequences, splits
from strandline.sources.compressed import (
    BLOCK_BYTES,
    CorruptGzipError,
    stage_compressed,
    decompress_gzip,
)
from strandline.sources.files import list_files, read_numbered_lines
from strandline.sources.paf import read_paf, get_malformed_lines, write_paf
from strandline.sources.sequences import (
    read_fasta,
    read_fastq,
    read_records,
    read_sequences,
)
from tests.brute_force import parse_file_records, decode_lines
from tests.helpers import assert_same_rows, random_dna, read_part_files

FASTA = b">a first\nACGT\nAC\n>b\nGG\n"
FASTQ = b"@r1 d\nACGT\n+\n@III\n@r2\nGG\n+r2\n+I\n"
PAF_LINE = "q\t100\t0\t61\t+\tt\t1000\t100\t165\t55\t65\t60\ttp:A:P\tcm:i:4\ts1:i:53\ts2:i:0\tdv:f:0.0001"


@pytest.fixture
def folder_of(tmp_path):
    def write_files(files):
        for name, content in files.items():
            path = tmp_path / "in put" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content)
        return str(tmp_path / "in put")

    return write_files


@pytest.fixture
def split_at(monkeypatch):
    """Return a function that sets the split size in bytes for text file scans, without affecting derived tables."""

    def set_split_size(n_bytes):
        def materialize_scan(df):
            settings = {
                "spark.sql.files.maxPartitionBytes": n_bytes,
                "spark.sql.files.maxPartitionNum": 8,
            }
            for name, value in settings.items():
                df.sparkSession.conf.set(name, value)
            materialized_df = write_out(df)
            for name in settings:
                df.sparkSession.conf.unset(name)
            assert (
                n_bytes > 100 or materialized_df.filter("split_start > 0").count() > 100
            )
            return materialized_df

        monkeypatch.setattr(splits, "write_out", materialize_scan)

    return set_split_size


@pytest.fixture
def tiny_splits(split_at):
    split_at(997)


@pytest.mark.usefixtures("tiny_splits", "like_a_cluster")
def test_line_numbers_do_not_depend_on_splits(spark, folder_of):
    lines = [random_dna(length, length) for length in [*range(90), 0, 3000, 0, 1]]
    input_dir = folder_of(
        {
            name: newline.join(lines).encode()
            for name, newline in (("a", "\n"), ("b é;", "\r\n"), ("c/d", "\r"))
        }
    )
    expected = [
        {"file_id": file_id, "line_no": i, "line": line}
        for file_id in range(3)
        for i, line in enumerate(lines)
    ]
    assert_same_rows(read_numbered_lines(spark, input_dir), expected)


def test_malformed_records_in_keep_drop_and_fail_modes(spark, folder_of):
    input_dir = folder_of({"reads.fq": FASTQ + b"r3\nA\n+\nI\n@r4\nA\n"})
    records = read_fastq(spark, input_dir, "keep").orderBy("record_no").collect()
    assert [(r.qual, r.status) for r in records] == [
        ("@III", "ok"),
        ("+I", "ok"),
        ("I", "bad_header"),
        (None, "incomplete"),
    ]
    assert read_fastq(spark, input_dir, "drop").count() == 2
    with pytest.raises(ValueError, match="of file 0 is (bad_header|incomplete)"):
        read_fastq(spark, input_dir)


def test_reads_mixed_formats_by_extension_and_quarantines_invalid_input(
    spark, tmp_path, folder_of
):
    files = {
        "a.fa.gz": gzip.compress(FASTA),
        "b.gz": gzip.compress(FASTQ),
        "c.fq.gz": gzip.compress(FASTQ * 50)[:-9],
        "d/e 100%.fna": b"junk\n" + FASTA,
        "notes.txt": FASTA,
    }
    input_dir = folder_of(files)
    rejects_dir = str(tmp_path / "rejects")
    records = (
        read_sequences(spark, input_dir, "drop", rejects_dir)
        .orderBy("seq_id")
        .collect()
    )
    assert [(r.seq_id, r.file_id, r.name) for r in records] == [
        (0, 0, "a"),
        (1, 0, "b"),
        (2, 1, "r1"),
        (3, 1, "r2"),
        (4, 3, "a"),
        (5, 3, "b"),
    ]
    reasons = {
        row.file_id: row.reason
        for row in spark.read.parquet(f"{rejects_dir}/files").collect()
    }
    assert reasons == {2: "damaged_gzip", 4: "unknown_format"}
    assert [
        (r.seq, r.status)
        for r in spark.read.parquet(f"{rejects_dir}/records").collect()
    ] == [("junk", "bad_header")]
    with pytest.raises(ValueError, match="notes.txt: unknown_format"):
        read_sequences(spark, f"{input_dir}/notes.txt")


def test_every_data_file_in_directory_is_read_or_quarantined(
    spark, tmp_path, folder_of
):
    files = {".a.fq": FASTQ, "_b.fa": FASTA, "c.fq.gz": b"", "d.fa": b"", "e.txt": b""}
    files |= {"_SUCCESS": b"", ".d.fa.crc": b"?"}
    input_dir = folder_of(files)
    rejects_dir = str(tmp_path / "rejects")
    records = (
        read_sequences(spark, input_dir, "drop", rejects_dir)
        .orderBy("seq_id")
        .collect()
    )
    assert [record.name for record in records] == ["r1", "r2", "a", "b"]
    reasons = {
        row.file_id: row.reason
        for row in spark.read.parquet(f"{rejects_dir}/files").collect()
    }
    assert reasons == {2: "damaged_gzip", 4: "unknown_format"}


@pytest.mark.parametrize("split_bytes", [1, 7, 1000])
def test_records_do_not_depend_on_split_boundaries(
    session_with, split_at, monkeypatch, folder_of, split_bytes
):
    monkeypatch.setattr(splits, "BLOCK_BYTES", 20)
    split_at(split_bytes)
    spark = session_with({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    rng = random.Random(4)
    fragments = [
        b">",
        b"@",
        b"\n",
        b"\n>",
        b"\n@",
        b"\r\n",
        b"\r",
        b"AC",
        b" ",
        "é".encode(),
        b"\xff",
    ]
    files = {
        f"{n:02}.f{'aq'[n % 2]}": b"".join(rng.choices(fragments, k=10 * n))
        for n in range(20)
    }
    files |= {
        "20.fa": codecs.BOM_UTF8 + FASTA,
        "21.fq": codecs.BOM_UTF8 + FASTQ,
        "22.fa": codecs.BOM_UTF8,
    }
    file_rows = [
        {"file_id": n, "path": path, "content": content}
        for n, (path, content) in enumerate(files.items())
    ]
    records_df = read_sequences(spark, folder_of(files), "drop").drop(
        "seq_id", "read_id", "n_bytes"
    )
    assert_same_rows(
        records_df,
        [record for file_row in file_rows for record in parse_file_records(file_row)],
    )
    assert sorted(read_numbered_lines(spark, folder_of(files)).collect()) == [
        (file_id, *line)
        for file_id, content in enumerate(files.values())
        for line in enumerate(decode_lines(content))
    ]


@pytest.mark.parametrize(
    ("block_bytes", "mark"),
    [(1, codecs.BOM_UTF8), (30, codecs.BOM_UTF8), (10_000, b"")],
)
def test_tiles_and_records_without_qualities_match_full_records(
    session_with, monkeypatch, folder_of, block_bytes, mark
):
    monkeypatch.setattr(splits, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(framing, "STORED_TILE_BASES", 5)
    spark = session_with({"spark.sql.execution.arrow.maxRecordsPerBatch": 1})
    rng = random.Random(5)
    lines = [
        b">a b\n",
        b"@r\n",
        b"+\n",
        b"ACGT\n",
        b"GG\r\n",
        b"\n",
        "é\n".encode(),
        FASTQ,
    ]
    files = {
        f"{n:02}.f{'aq'[n % 2]}": mark * (n % 3 == 0)
        + b"".join(rng.choices(lines, k=n))
        for n in range(30)
    }
    file_rows = [
        {"file_id": n, "path": path, "content": content}
        for n, (path, content) in enumerate(files.items())
    ]
    expected = [
        {**record, "seq_len": len(record["seq"])}
        for file_row in file_rows
        for record in parse_file_records(file_row)
    ]

    records_df = read_records(spark, folder_of(files), "keep", with_qualities=False)
    assert_same_rows(
        records_df.filter("status = 'ok'").drop("read_id", "n_bytes", "status"),
        expected,
    )
    n_bytes = sum(
        len(line.encode()) + 1
        for content in files.values()
        for line in decode_lines(content)
    )
    assert records_df.selectExpr(
        "sum(n_bytes)", "count(DISTINCT read_id) = count(*)"
    ).first() == (n_bytes, True)

    tiles_df = read_records(spark, folder_of(files), "drop", tiled=True)
    reassembled_df = tiles_df.groupBy(
        "read_id", "file_id", "record_no", "name", "seq_len"
    ).agg(F.expr(f"{concat_bases_sql()} AS seq"))
    assert_same_rows(reassembled_df.drop("read_id"), expected)
    prev_tile_end_sql = "nvl(lag(tile_start + length(bases)) OVER (PARTITION BY read_id ORDER BY tile_start), 0)"
    assert all(
        row[0]
        for row in tiles_df.selectExpr(f"tile_start = {prev_tile_end_sql}").collect()
    )
    assert tiles_df.filter("tile_start = 0").count() == len(expected)


def test_reads_directory_through_viewfs_mount_table(spark, tmp_path, folder_of):
    input_dir = folder_of(
        {"_metadata.fa": FASTA, "b[1].fq": FASTQ, "c.fa.gz": gzip.compress(FASTA)}
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lab.link./runs", tmp_path.as_uri()
    )
    records = (
        read_sequences(spark, input_dir.replace(str(tmp_path), "viewfs://lab/runs"))
        .orderBy("seq_id")
        .collect()
    )
    assert [record.name for record in records] == ["a", "b", "r1", "r2", "a", "b"]


def test_reads_files_accessible_only_through_spark(
    spark, monkeypatch, tmp_path, folder_of
):
    files = {
        "a.fa": FASTA,
        "b.gz": gzip.compress(FASTQ),
        "c.gz": b"",
        "d.fq.gz": gzip.compress(FASTQ * 9, 0),
    }
    monkeypatch.setattr(sequences, "mounted_path", lambda path: None)
    monkeypatch.setattr(sequences, "MAX_FETCHED_BYTES", 100)
    streamed_file_ids = []
    original_stage = sequences.stage_compressed

    def stage_compressed_spy(compressed_df, destination):
        streamed_file_ids.extend(
            row.file_id
            for row in compressed_df.collect()
            if "content" not in compressed_df.columns
        )
        return original_stage(compressed_df, destination)

    monkeypatch.setattr(sequences, "stage_compressed", stage_compressed_spy)
    records_df = read_records(
        spark, folder_of(files), "drop", str(tmp_path / "rejects")
    )
    assert sorted(records_df.groupBy("file_id").count().collect()) == [
        (0, 2),
        (1, 2),
        (3, 18),
    ] and streamed_file_ids == [3]
    assert [
        row.file_id
        for row in spark.read.parquet(str(tmp_path / "rejects" / "files")).collect()
    ] == [2]


def test_decompression_yields_bounded_blocks():
    uncompressed = b"A" * (3 * BLOCK_BYTES) + random_dna(5 * BLOCK_BYTES, 1).encode()
    blocks = list(
        decompress_gzip(
            io.BytesIO(
                gzip.compress(uncompressed, 1) + gzip.compress(b"A" * BLOCK_BYTES)
            )
        )
    )
    assert b"".join(blocks) == uncompressed + b"A" * BLOCK_BYTES
    assert max(map(len, blocks)) <= BLOCK_BYTES


@pytest.mark.parametrize(
    "damage",
    [
        lambda compressed: b"",
        lambda compressed: compressed[:-1],
        lambda compressed: compressed + b"x",
        lambda compressed: compressed[:-8] + bytes(8),
    ],
)
def test_corrupt_gzip_raises_error(damage):
    with pytest.raises(CorruptGzipError):
        list(decompress_gzip(io.BytesIO(damage(gzip.compress(FASTA)))))


def test_staging_leaves_no_partial_files_and_does_not_overwrite(
    spark, tmp_path, folder_of
):
    files_df = list_files(
        spark,
        folder_of(
            {"a.fa.gz": gzip.compress(FASTA), "b.fa.gz": gzip.compress(FASTA) + b"cut"}
        ),
    )
    stage_compressed(files_df, str(tmp_path / "staged"))
    with pytest.raises(FileExistsError):
        stage_compressed(files_df, str(tmp_path / "staged"))
    assert {
        path.name: path.read_bytes() for path in (tmp_path / "staged").iterdir()
    } == {"0_a.fa": FASTA}


def test_paf_round_trip(spark, tmp_path, folder_of):
    hits_df = read_paf(
        spark, folder_of({"hits.paf": f"\n{PAF_LINE}\r\nnot a hit\n".encode()})
    )
    write_paf(hits_df, str(tmp_path / "folder"))
    write_paf(hits_df, str(tmp_path / "out" / "one.paf"), single_file=True)
    write_paf(hits_df.limit(0), str(tmp_path / "out" / "none.paf"), single_file=True)
    with pytest.raises(FileExistsError):
        write_paf(hits_df.limit(0), str(tmp_path / "out" / "one.paf"), single_file=True)
    assert (
        read_part_files(tmp_path / "folder")
        == (tmp_path / "out" / "one.paf").read_text()
        == PAF_LINE + "\n"
    )
    assert (tmp_path / "out" / "none.paf").read_text() == ""
    assert not list((tmp_path / "out").glob(".draft-*"))


def test_malformed_lines_exclude_valid_hits_and_blank_lines(spark):
    lines_df = spark.createDataFrame(
        [(PAF_LINE,), ("",), ("\r",), (PAF_LINE[:20],)], "line string"
    )
    assert [row.line for row in get_malformed_lines(lines_df).collect()] == [
        PAF_LINE[:20]
    ]
