"""Compare the chaining, file-decoding and iterative queries row by row with pure-Python reference implementations."""

import hashlib
import re
from collections import Counter
from itertools import accumulate, pairwise
from operator import itemgetter

import pytest

from strandline.queries import database, files, profiles, reads, streams
from strandline.queries.hits import lift_hits
from tests import brute_force
from tests.brute_force import group_rows, rank_key
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def anchor_groups(table):
    return brute_force.group_anchors(table("query_reads"), table("ref_targets"))


@pytest.fixture(scope="module")
def candidates(table):
    return brute_force.candidates(table("query_reads"), table("ref_targets"))


@pytest.fixture(scope="module")
def whole_hits(table):
    return brute_force.map_reads(table("query_reads"), table("ref_targets"))


@pytest.fixture(scope="module")
def sharded_hits(table):
    return brute_force.map_reads_per_shard(table("query_reads"), table("ref_targets"))


@pytest.fixture(scope="module")
def overlaps(table):
    reads_as_targets = [
        {**read, "target_id": read["read_id"], "name": ""}
        for read in table("query_reads")
    ]
    hits_by_pair = group_rows(
        brute_force.candidates(table("query_reads"), reads_as_targets),
        "read_id",
        "target_id",
    )
    return [
        {"read_a": a, "read_b": b, **min(hits, key=rank_key)}
        for (a, b), hits in hits_by_pair.items()
        if a < b
    ]


def filter_primary_hits(hits):
    return [hit for hit in hits if hit["tp"] == "P"]


def count_covered_bases(hits):
    return len(
        {position for hit in hits for position in range(hit["qstart"], hit["qend"])}
    )


def parse_uploaded_records(uploads):
    return [
        record
        for file in sorted(uploads, key=itemgetter("file_id"))
        for record in brute_force.parse_file_records(file)
    ]


def map_records(records, targets):
    queries = [
        {**record, "read_id": (record["file_id"], record["record_no"])}
        for record in records
    ]
    hits = brute_force.map_reads_per_shard(queries, targets)
    return [
        {**hit, "file_id": hit["read_id"][0], "record_no": hit["read_id"][1]}
        for hit in hits
    ]


def serialize_record(record):
    header = " ".join(
        part for part in (record["name"], record["description"]) if part is not None
    )
    seq, qual = record["seq"], record["qual"]
    lines = [f">{header}", seq] if qual is None else [f"@{header}", seq, "+", qual]
    return "".join(f"{line}\n" for line in lines).encode()


def chunk_records(
    records, n_chunks, size_fn=lambda record: len(serialize_record(record))
):
    total_size = sum(map(size_fn, records))
    cumulative_size = 0
    chunks = []
    for record in records:
        if cumulative_size * n_chunks >= total_size * len(chunks):
            chunks.append([])
        chunks[-1].append(record)
        cumulative_size += size_fn(record)
    return chunks


def make_anchor_row(key, anchors, i):
    return dict(
        zip(
            ("read_id", "target_id", "rev", "i", "x", "y"),
            (*key, i, *anchors[i]),
            strict=True,
        )
    )


def test_read_sequences(spark, data_dir, table):
    expected = [
        {**record, "seq_id": i}
        for i, record in enumerate(parse_uploaded_records(table("seq_files")))
    ]
    assert_same_rows(files.read_sequences(spark, data_dir), expected)


def test_number_lines(spark, data_dir, table):
    expected = [
        {"file_id": file["file_id"], "line_no": i, "line": line}
        for file in table("seq_files")
        if not file["path"].endswith(".gz")
        for i, line in enumerate(brute_force.decode_lines(file["content"] or b""))
    ]
    assert_same_rows(files.number_lines(spark, data_dir), expected)


def test_stage_compressed(spark, data_dir, table):
    expected = []
    for file in table("seq_files"):
        if name_match := re.search(r"([^/]*)\.gz\Z", file["path"]):
            row = {
                **file,
                "staged_name": name_match[1],
                "status": "damaged",
                "n_bytes": None,
                "digest": None,
            }
            if (decompressed := brute_force.gunzip(file["content"])) is not None:
                row.update(
                    status="ok",
                    n_bytes=len(decompressed),
                    digest=hashlib.sha256(decompressed).hexdigest(),
                )
            expected.append(row)
    assert_same_rows(files.stage_compressed(spark, data_dir), expected)


def test_stream_ingest_files(spark, data_dir, table):
    expected = []
    for path, versions in group_rows(table("seq_files"), "path").items():
        latest = max(versions, key=itemgetter("modified_at", "file_id"))
        status = "unreadable" if brute_force.read_file_bytes(latest) is None else "ok"
        lengths = [
            len(record["seq"]) for record in brute_force.parse_file_records(latest)
        ]
        counts = {
            "n_versions": len(versions),
            "n_records": len(lengths),
            "n_bases": sum(lengths),
        }
        expected.append(
            {
                **latest,
                **counts,
                "status": (
                    status if brute_force.detect_file_format(path) else "unknown_format"
                ),
            }
        )
    assert_same_rows(streams.stream_ingest_files(spark, data_dir), expected)


def test_unmapped_reads(spark, data_dir, table, candidates):
    seed_table = brute_force.build_seed_table(table("ref_targets"))
    candidates_by_read = group_rows(candidates, "read_id")

    def get_unmapped_reason(seq):
        counts = [
            len(seed_table.get(seed_hash, []))
            for _, seed_hash, _ in brute_force.seeds(seq, 15, 10)
        ]
        stages_passed = {
            "no_bases": seq,
            "no_seed": counts,
            "no_match": any(counts),
            "repetitive": any(0 < count <= 100 for count in counts),
        }
        return next(
            (reason for reason, passed in stages_passed.items() if not passed),
            "no_chain",
        )

    expected = [
        {
            **read,
            "qlen": len(read["seq"] or ""),
            "reason": get_unmapped_reason(read["seq"]),
        }
        for read in table("query_reads")
        if read["read_id"] not in candidates_by_read
    ]
    assert_same_rows(reads.unmapped_reads(spark, data_dir), expected)


def test_sample_mapping_report(spark, data_dir, table, whole_hits):
    hits_by_read = group_rows(filter_primary_hits(whole_hits), "read_id")
    expected = []
    for sample, sample_reads in group_rows(table("query_reads"), "sample").items():
        hit_groups = [
            hits_by_read[read["read_id"]]
            for read in sample_reads
            if read["read_id"] in hits_by_read
        ]
        expected.append(
            {
                "sample": sample,
                "n_reads": len(sample_reads),
                "n_bases": sum(len(read["seq"] or "") for read in sample_reads),
                "n_mapped": len(hit_groups),
                "n_split": sum(len(read_hits) > 1 for read_hits in hit_groups),
                "n_confident": sum(
                    any(hit["mapq"] >= 30 for hit in read_hits)
                    for read_hits in hit_groups
                ),
                "mapped_bases": sum(map(count_covered_bases, hit_groups)),
                "mapped_share": len(hit_groups) / len(sample_reads),
            }
        )
    assert_same_rows(reads.sample_mapping_report(spark, data_dir), expected)


def test_sharding_effect(spark, data_dir, whole_hits, sharded_hits):
    hits_by_mode = {
        "sharded": group_rows(filter_primary_hits(sharded_hits), "read_id"),
        "whole": group_rows(filter_primary_hits(whole_hits), "read_id"),
    }
    expected = []
    for read_id in {*hits_by_mode["sharded"], *hits_by_mode["whole"]}:
        best_hit_keys = {
            min(map(rank_key, hits[read_id]), default=())[1:]
            for hits in hits_by_mode.values()
        }
        row = {"read_id": read_id, "same_best": len(best_hit_keys) == 1}
        for mode, hits in hits_by_mode.items():
            row[f"n_{mode}"] = len(hits[read_id])
            row[f"confident_{mode}"] = sum(hit["mapq"] >= 30 for hit in hits[read_id])
        expected.append(row)
    assert_same_rows(reads.sharding_effect(spark, data_dir), expected)


def test_remap_after_update(spark, data_dir, table, candidates):
    updated_targets = {target["target_id"]: target for target in table("ref_targets")}
    for change in sorted(
        table("target_changes"), key=itemgetter("changed_at", "change_id")
    ):
        if change["op"] == "delete":
            updated_targets.pop(change["target_id"], None)
        elif change["op"] == "upsert" and None not in itemgetter(
            "name", "shard_id", "seq"
        )(change):
            updated_targets[change["target_id"]] = change
    before = group_rows(candidates, "read_id")
    after = group_rows(
        brute_force.candidates(table("query_reads"), list(updated_targets.values())),
        "read_id",
    )
    expected = []
    for read_id in {*before, *after}:
        old, new = (
            min(hits_by_read[read_id], key=rank_key, default={})
            for hits_by_read in (before, after)
        )
        if old.get("target_id") != new.get("target_id"):
            row = {
                "read_id": read_id,
                "kind": "moved" if old and new else "lost" if old else "gained",
            }
            for prefix, hit in (("old", old), ("new", new)):
                row |= {
                    f"{prefix}_target_id": hit.get("target_id"),
                    f"{prefix}_s1": hit.get("s1"),
                }
            expected.append(row)
    assert_same_rows(reads.remap_after_update(spark, data_dir), expected)


def test_contig_read_depth(spark, data_dir, table, sql_rows):
    contigs = [
        {**record, "target_id": (record["file_id"], record["record_no"])}
        for record in sql_rows("fasta_records")
    ]
    hits_by_contig = group_rows(
        filter_primary_hits(brute_force.map_reads(table("query_reads"), contigs)),
        "target_id",
    )
    for contig in contigs:
        hits, n_bases = hits_by_contig[contig["target_id"]], len(contig["seq"])
        contig.update(
            n_bases=n_bases, n_hits=len(hits), n_reads=len(group_rows(hits, "read_id"))
        )
        contig["mean_depth"] = (
            sum(hit["tend"] - hit["tstart"] for hit in hits) / n_bases
            if n_bases
            else None
        )
    assert_same_rows(reads.contig_read_depth(spark, data_dir), contigs)


def test_read_overlaps(spark, data_dir, overlaps):
    assert_same_rows(reads.read_overlaps(spark, data_dir), overlaps)


def test_overlap_clusters(spark, data_dir, table, overlaps):
    edges = [(hit["read_a"], hit["read_b"]) for hit in overlaps if hit["s1"] >= 200]
    degree = Counter(read_id for edge in edges for read_id in edge)
    clusters = brute_force.connected_components(
        (read["read_id"] for read in table("query_reads")), edges
    )
    expected = [
        {
            "read_id": read_id,
            "cluster_id": min(cluster),
            "cluster_size": len(cluster),
            "n_links": degree[read_id],
        }
        for read_id, cluster in clusters.items()
    ]
    assert_same_rows(reads.overlap_clusters(spark, data_dir), expected)


def test_redundant_targets(spark, data_dir, table):
    targets = table("ref_targets")
    shard_by_target = {target["target_id"]: target["shard_id"] for target in targets}
    hits = brute_force.candidates(
        [{**target, "read_id": target["target_id"]} for target in targets], targets
    )
    containments = [
        {
            "target_id": a,
            "n_bases": pair_hits[0]["qlen"],
            "covered_by": b,
            "covered_bases": count_covered_bases(pair_hits),
        }
        | {"same_shard": shard_by_target[a] == shard_by_target[b]}
        for (a, b), pair_hits in group_rows(hits, "read_id", "target_id").items()
        if (pair_hits[0]["tlen"], -b) > (pair_hits[0]["qlen"], -a)
        and 100 * count_covered_bases(pair_hits) >= 95 * pair_hits[0]["qlen"]
    ]
    expected = [
        min(
            target_containments,
            key=lambda row: (-row["covered_bases"], row["covered_by"]),
        )
        for target_containments in group_rows(containments, "target_id").values()
    ]
    assert_same_rows(database.redundant_targets(spark, data_dir), expected)


def test_assemble_reads(spark, data_dir, table, overlaps):
    expected = brute_force.assemble_contigs(table("query_reads"), overlaps)
    assert expected
    assert_same_rows(reads.assemble_reads(spark, data_dir), expected)


def test_evaluate_assemblies(spark, data_dir, table, sql_rows):
    def is_misassembly(left, right):
        target_gap = (
            right["tstart"] - left["tend"]
            if left["strand"] == "+"
            else left["tstart"] - right["tend"]
        )
        same_target_and_strand = (left["target_id"], left["strand"]) == (
            right["target_id"],
            right["strand"],
        )
        return (
            not same_target_and_strand
            or abs(target_gap - (right["qstart"] - left["qend"])) >= 50
        )

    records = sql_rows("fasta_records")
    contigs = [
        {**r, "read_id": (r["file_id"], r["record_no"]), "sample": r["file_id"]}
        for r in records
    ]
    hits_by_file = group_rows(
        filter_primary_hits(brute_force.map_reads(contigs, table("ref_targets"))),
        "sample",
    )
    expected = []
    for file_id, file_contigs in group_rows(contigs, "file_id").items():
        hits, n_bases = sorted(
            hits_by_file.get(file_id, []), key=itemgetter("qstart")
        ), sum(len(r["seq"]) for r in file_contigs)
        hit_groups = group_rows(hits, "read_id").values()
        aligned_bases = sum(map(count_covered_bases, hit_groups))
        covered_bases = len(
            {
                (hit["target_id"], pos)
                for hit in hits
                for pos in range(hit["tstart"], hit["tend"])
            }
        )
        lengths = sorted((hit["qend"] - hit["qstart"] for hit in hits), reverse=True)
        lengths_with_cumsum = zip(lengths, accumulate(lengths), strict=True)
        target_bases = sum({hit["target_id"]: hit["tlen"] for hit in hits}.values())
        expected.append(
            {
                "file_id": file_id,
                "n_contigs": len(file_contigs),
                "n_bases": n_bases,
                "n_unaligned": len(file_contigs) - len(hit_groups),
                "aligned_bases": aligned_bases,
                "covered_bases": covered_bases,
                "recovered_share": covered_bases / target_bases if hits else None,
                "duplication": aligned_bases / covered_bases if hits else None,
                "n_misassemblies": sum(
                    is_misassembly(*pair)
                    for contig_hits in hit_groups
                    for pair in pairwise(contig_hits)
                ),
                "na50": next(
                    (
                        length
                        for length, cumsum in lengths_with_cumsum
                        if 2 * cumsum >= n_bases
                    ),
                    None,
                ),
            }
        )
    assert_same_rows(reads.evaluate_assemblies(spark, data_dir), expected)


def test_extend_alignments(spark, data_dir, table, whole_hits):
    read_seqs = {read["read_id"]: read["seq"] for read in table("query_reads")}
    target_seqs = {
        target["target_id"]: target["seq"] for target in table("ref_targets")
    }
    expected = [
        brute_force.extend_hit(
            hit, read_seqs[hit["read_id"]], target_seqs[hit["target_id"]]
        )
        for hit in whole_hits
    ]
    assert_same_rows(reads.extend_alignments(spark, data_dir), expected)


def test_align_contigs(spark, data_dir, table, sql_rows):
    contigs = sql_rows("fasta_records")
    target_seqs = {row["target_id"]: row["seq"] for row in table("ref_targets")}
    expected = []
    for hit in brute_force.map_reads(
        [{**record, "read_id": n} for n, record in enumerate(contigs)],
        table("ref_targets"),
    ):
        contig = contigs[hit["read_id"]]
        expected.append(
            contig
            | brute_force.extend_hit(hit, contig["seq"], target_seqs[hit["target_id"]])
        )
    assert_same_rows(reads.align_contigs(spark, data_dir), expected)


def test_mark_duplicates(spark, data_dir, table, whole_hits):
    target_seqs = {row["target_id"]: row["seq"] for row in table("ref_targets")}
    best_hit_by_read = {hit["read_id"]: hit for hit in whole_hits if hit["rank"] == 1}
    duplicate_sets = {}
    for read in table("query_reads"):
        locus = dict.fromkeys(("target_id", "strand", "outer_start", "outer_end"))
        if hit := best_hit_by_read.get(read["read_id"]):
            hit = brute_force.extend_hit(
                hit, read["seq"], target_seqs[hit["target_id"]]
            )
            left_clip, right_clip = (hit["aln_qstart"], hit["qlen"] - hit["aln_qend"])[
                :: 1 if hit["strand"] == "+" else -1
            ]
            values = (
                hit["target_id"],
                hit["strand"],
                hit["aln_tstart"] - left_clip,
                hit["aln_tend"] + right_clip,
            )
            locus = dict(zip(locus, values, strict=True))
        valid_qual = (
            read["qual"] if len(read["qual"] or "") == len(read["seq"] or "") else None
        )
        row = {
            **read,
            **locus,
            "qual_sum": sum(ord(char) - 33 for char in valid_qual or ""),
        }
        duplicate_sets.setdefault(
            (read["sample"], *locus.values()) if hit else read["read_id"], []
        ).append(row)
    expected = []
    for rows in duplicate_sets.values():
        kept_read_id = min(rows, key=lambda row: (-row["qual_sum"], row["read_id"]))[
            "read_id"
        ]
        set_fields = {"kept_read_id": kept_read_id, "set_size": len(rows)}
        expected += [
            {**row, **set_fields, "duplicate": row["read_id"] != kept_read_id}
            for row in rows
        ]
    assert any(row["duplicate"] for row in expected)
    assert_same_rows(reads.mark_duplicates(spark, data_dir), expected)


def test_lift_hits(spark, data_dir, table, sql_rows):
    valid_hit_ids = {
        row["hit_id"] for row in sql_rows("hit_verdicts") if row["status"] == "ok"
    }
    hits = {
        hit["hit_id"]: hit
        for hit in table("chain_hits")
        if hit["hit_id"] in valid_hit_ids
    }
    expected = brute_force.lift_over_hits(
        hits.values(), table("ref_targets"), table("target_changes")
    )
    assert {row["status"] for row in expected} >= {"unchanged", "lifted", "withdrawn"}
    assert_same_rows(lift_hits(spark, data_dir), expected)


def test_align_hit_bases(spark, data_dir, table, whole_hits):
    read_seqs = {read["read_id"]: read["seq"] for read in table("query_reads")}
    target_seqs = {
        target["target_id"]: target["seq"] for target in table("ref_targets")
    }
    expected = []
    for hit in filter_primary_hits(whole_hits):
        query = read_seqs[hit["read_id"]][hit["qstart"] : hit["qend"]]
        target = target_seqs[hit["target_id"]][hit["tstart"] : hit["tend"]]
        distance = brute_force.edit_distance(
            brute_force.reverse_complement(query) if hit["strand"] == "-" else query,
            target,
        )
        expected.append(
            {
                **hit,
                "edit_distance": distance,
                "base_identity": 1 - distance / max(len(query), len(target)),
            }
        )
    assert_same_rows(reads.align_hit_bases(spark, data_dir), expected)


def test_estimate_abundance(spark, data_dir, sql_rows):
    assert_same_rows(
        profiles.estimate_abundance(spark, data_dir),
        brute_force.estimate_abundance(sql_rows("sound_hits")),
    )
