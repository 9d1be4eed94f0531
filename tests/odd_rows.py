"""Edge-case rows for the input tables. All data, including the corrupt files, is synthetic."""

import gzip
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from strandline.sources.tables import SCHEMAS
from tests.brute_force import reverse_complement
from tests.helpers import mutate_sequence, random_dna

LARGE_ID = 2**53 + 1
NOON = datetime(2025, 3, 5, 12)
GENOME = random_dna(3000, "odd genome")
TANDEM_REPEAT_UNIT = random_dna(37, "tandem unit")


def write_with_edge_cases(source: Path, destination: Path) -> None:
    """Copy the tables from `source` to `destination`, appending the edge-case rows."""
    edge_case_rows = _build_edge_case_rows()
    for name in SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            edge_case_rows.get(name, []), table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), destination / f"{name}.parquet"
        )


def _build_edge_case_rows() -> dict[str, list[dict]]:
    return {
        "index_shards": [{"shard_id": -7, "shard_path": "no ending; and empty"}],
        "ref_targets": _build_targets(),
        "target_changes": _build_changes(),
        "query_reads": _build_reads(),
        "fasta_lines": _build_fasta_lines(),
        "fastq_lines": _build_fastq_lines(),
        "seq_files": _build_files(),
        "run_chunks": [
            {
                "chunk_id": -1,
                "run_id": -1,
                "chunk_path": "q",
                "n_bytes": 0,
                "queued_at": NOON,
            }
        ],
        "task_attempts": _build_attempts(),
        "paf_lines": _build_paf_lines(),
        "chain_hits": _build_hits(),
        "hit_labels": [{"hit_id": -1, "correct": 7}, {"hit_id": -999, "correct": 1}],
    }


def _build_targets() -> list[dict]:
    sequences = {
        -5: "é再🧬" + GENOME[:1500] + "ß" + GENOME[1500:].lower(),
        -4: reverse_complement(GENOME[200:1400]),
        -3: "A" * 400,
        -2: TANDEM_REPEAT_UNIT * 12,
        -1: None,
        LARGE_ID: GENOME[:24],
        LARGE_ID + 1: GENOME[:15],
    }
    return [
        {
            "target_id": target_id,
            "name": "same name",
            "shard_id": LARGE_ID if target_id == -4 else 0,
            "seq": seq,
        }
        for target_id, seq in sequences.items()
    ]


def _build_changes() -> list[dict]:
    changes = [
        {"target_id": -4, "op": "delete"},
        {"target_id": -3, "op": "UPSERT", "name": "x", "shard_id": 1, "seq": GENOME},
        {"target_id": -2, "op": "delete"},
        {
            "target_id": -2,
            "op": "upsert",
            "name": "moved",
            "shard_id": -9,
            "seq": GENOME[1000:2500],
        },
        {"target_id": -1, "op": "upsert", "name": "", "shard_id": 2, "seq": ""},
    ]
    return [
        {"change_id": LARGE_ID + i, "changed_at": NOON, **change}
        for i, change in enumerate(changes)
    ] * 2


def _build_reads() -> list[dict]:
    sequences = [
        "🧬é" + GENOME[100:600] + "\r\n" + GENOME[600:900],
        reverse_complement(mutate_sequence(GENOME[1200:2900], 0.05, 1)).lower() + "再",
        GENOME[2000:2300] + reverse_complement(GENOME[300:700]),
        TANDEM_REPEAT_UNIT * 6,
        "A" * 120,
        "ACGT" * 30,
        GENOME[:23],
        "",
        None,
    ]
    return [
        {
            "read_id": (LARGE_ID if i % 2 else -20) + i,
            "name": "r\t@\n1",
            "description": " a\r\nb ",
            "seq": seq,
            "qual": "@",
        }
        for i, seq in enumerate(sequences)
    ]


def _build_line_rows(files: dict[int, list[str]], step: int) -> list[dict]:
    return [
        {"file_id": file_id, "path": "/same path", "line_no": step * i, "line": line}
        for file_id, lines in files.items()
        for i, line in enumerate(lines)
    ]


def _build_fasta_lines() -> list[dict]:
    files = {
        -2: ["no header", ""],
        -1: [">", "> ", ">a\tb  c \r", "\r", ">a\tb"],
        LARGE_ID: [
            "",
            ">é x>y",
            GENOME[:700] + "\r",
            "A\rC\r\r",
            "🧬",
            GENOME[700:1900],
            ">é",
            "acgt ",
        ],
    }
    return _build_line_rows(files, step=20_001)


def _build_fastq_lines() -> list[dict]:
    lines = [
        "@q é\r",
        GENOME[50:250],
        "+q",
        "@" * 200,
        "",
        "",
        "",
        "",
        "@",
        "",
        "+",
        "",
        "@cut",
        "AC",
    ]
    return _build_line_rows({-1: lines}, step=1) + _build_line_rows(
        {LARGE_ID: lines}, step=3
    )


def _build_files() -> list[dict]:
    fasta = f">g 1\r{GENOME[:90]}\r{GENOME[90:400]}".encode()
    fastq = f"@g\n{GENOME[500:700]}\n+\n\n".encode()
    files = [
        ("/in/a:b*[1]%20 é.fa", fasta),
        (
            "/in/_hidden.fa.gz",
            gzip.compress(fasta[:50]) + gzip.compress(b"") + gzip.compress(fasta[50:]),
        ),
        (".fq", fastq),
        ("/in/bytes.fasta", b">\xff\xe2\x82 \xf0\x9f\r\n\r\nAC\xc3\n\n"),
        ("/in/twice.fq.gz.gz", gzip.compress(fastq)),
        ("/in/other.bz2.gz", gzip.compress(fastq)),
        ("/in/padded.fq.gz", gzip.compress(fastq) + b"\0"),
        ("/in/nothing.gz", gzip.compress(b"")),
        ("/in/empty.gz", b""),
        ("/in/null.gz", None),
        ("/in/plain.bz2", fastq),
        ("/in/folder.fa/", fasta),
        ("/in/" + "long" * 100 + ".fastq", fastq),
        (".fq", None),
    ]
    return [
        {
            "file_id": (LARGE_ID if i % 2 else -50) + i,
            "path": path,
            "content": content,
            "modified_at": NOON,
        }
        for i, (path, content) in enumerate(files)
    ]


def _build_attempts() -> list[dict]:
    attempts = [
        {
            "ended_at": NOON - timedelta(microseconds=1500),
            "exit_code": 0,
            "stderr": "\r\r\n\n é\rend",
        },
        {
            "ended_at": NOON - timedelta(microseconds=1700),
            "exit_code": 0,
            "stderr": "\n",
        },
        {"shard_id": 0, "exit_code": -9, "stderr": ""},
        {"shard_id": 0},
        {
            "shard_id": 99,
            "ended_at": NOON + timedelta(microseconds=999),
            "exit_code": 0,
            "stderr": "x",
        },
        {"chunk_id": -99, "run_id": -2, "stderr": "x\n"},
    ]
    defaults = {"run_id": -1, "chunk_id": -1, "shard_id": -7, "started_at": NOON}
    return [
        {**defaults, "attempt_id": i - 10, **attempt}
        for i, attempt in enumerate(attempts)
    ] * 2


def _build_paf_lines() -> list[dict]:
    hit = "🧬q\t900\t0\t500\t+\t\t1000\t0\t500\t400\t500\t060"
    lines = [
        hit,
        hit + "\t",
        hit + "\t\t\ttp:A:é\tcm:i:x\tcm:i:5\ts1:i:1234567890\tdv:f:1.\tzz:Z:a b\r",
        hit + "\ts1:i:400\tcm:i:020\tdv:f:007\ttp:A:PP\ts2:i:-1",
        hit + "\tcm:i:20\ts1:i:400\r\r",
        hit + "\n",
        hit.replace("060", "256"),
        hit.replace("060", "9" * 18),
        hit.replace("900", "9" * 18) + "\tcm:i:3\ts1:i:999999999",
        hit.replace("900", "9" * 19),
        hit.replace("900", "+900"),
        hit.replace("900", "٩٠٠"),
        "\t" * 5,
        "\r",
        "",
    ]
    return [
        {"attempt_id": -10, "run_id": -1, "shard_id": -7, "line_no": i, "line": line}
        for i, line in enumerate(lines)
    ] * 2


def _build_hits() -> list[dict]:
    defaults = {
        "query_id": -1,
        "qname": "q\t1",
        "qlen": 1000,
        "qstart": 0,
        "qend": 500,
        "strand": "+",
        "target_id": -4,
    }
    defaults |= {
        "tname": "é\nt",
        "tlen": 9000,
        "tstart": 900,
        "tend": 1400,
        "matchlen": 400,
        "maplen": 500,
    }
    defaults |= {
        "cm": 20,
        "s1": 400,
        "shard_id": LARGE_ID,
        "reported_at": datetime(2025, 3, 5, 23, 59, 59, 999999),
    }
    overrides = [
        {},
        {},
        {"qstart": 250, "qend": 750, "tname": "🧬"},
        {"qstart": 251, "qend": 751, "tname": "￿", "target_id": -1},
        {
            "query_id": LARGE_ID,
            "qlen": 2**40,
            "qstart": 2**39,
            "qend": 2**39 + 9,
            "s1": 2**31 - 1,
            "sample": "",
        },
        {
            "query_id": LARGE_ID,
            "qlen": 2**41,
            "qstart": 2**39,
            "qend": 2**39 + 5,
            "s1": 2**31 - 2,
            "target_id": LARGE_ID,
        },
        {
            "query_id": -2,
            "tlen": 2**40,
            "tstart": 2**39,
            "tend": 2**39 + 3,
            "reported_at": None,
        },
        {"strand": "*"},
        {"qstart": -1},
        {"cm": 0},
        {"s1": None},
    ]
    return [
        {**defaults, "hit_id": -1 - i, **override}
        for i, override in enumerate(overrides)
    ] * 2
