"""Brute-force reference implementations in plain Python, written for readability rather than speed."""

import math
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import cache
from itertools import pairwise
from operator import itemgetter

import numpy as np

_COMPLEMENT = str.maketrans("ACGTacgt", "TGCAtgca")
_UPPER = str.maketrans("acgt", "ACGT")
_DIGITS = str.maketrans("ACGT", "0123")


def group_rows(rows: Iterable[dict], *key_columns: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*key_columns)(row)].append(row)
    return groups


def reverse_complement(seq: str) -> str:
    return seq.translate(_COMPLEMENT)[::-1]


def hash_kmer(kmer: str) -> int:
    x = int(kmer.translate(_DIGITS), 4)
    mask = 4 ** len(kmer) - 1
    x = (~x + (x << 21)) & mask
    x ^= x >> 24
    x = (x * 265) & mask
    x ^= x >> 14
    x = (x * 21) & mask
    x ^= x >> 28
    return (x + (x << 31)) & mask


def words(seq: str | None, k: int) -> dict[int, tuple[str, str]]:
    """Return each ACGT-only k-mer and its reverse complement, keyed by position."""
    kmers = {}
    for run in re.finditer("[ACGT]+", (seq or "").translate(_UPPER)):
        forward, reverse, n = run[0], reverse_complement(run[0]), len(run[0])
        kmers |= {
            run.start() + i: (forward[i : i + k], reverse[n - i - k : n - i])
            for i in range(n - k + 1)
        }
    return kmers


def canonical_kmers(seq: str | None, k: int) -> list[str]:
    return [min(strands) for strands in words(seq, k).values()]


@cache
def seeds(seq: str | None, k: int = 15, w: int = 10) -> list[tuple[int, int, bool]]:
    """Return (pos, hash, rev) for every minimizer."""
    strands = {pos: pair for pos, pair in words(seq, k).items() if pair[0] != pair[1]}
    hashes = [
        hash_kmer(min(strands[pos])) if pos in strands else None
        for pos in range(len(seq or "") - k + 1)
    ]
    positions = set()
    for start in range(len(hashes) - w + 1):
        window = hashes[start : start + w]
        if None not in window:
            min_hash = min(window)
            positions.update(
                start + i for i, kmer_hash in enumerate(window) if kmer_hash == min_hash
            )
    return [
        (pos, hashes[pos], strands[pos][1] < strands[pos][0])
        for pos in sorted(positions)
    ]


def build_seed_table(targets: list[dict], k: int = 15, w: int = 10) -> dict[int, list]:
    table = defaultdict(list)
    for target in targets:
        for pos, seed_hash, rev in seeds(target["seq"], k, w):
            table[seed_hash].append((target["target_id"], pos, rev))
    return dict(table)


def group_anchors(
    reads: list[dict], targets: list[dict], k: int = 15, w: int = 10, max_occ: int = 100
) -> dict:
    """Return the sorted (x, y) anchors for each (read_id, target_id, rev)."""
    table = build_seed_table(targets, k, w)
    groups = defaultdict(list)
    for read in reads:
        for pos, seed_hash, rev in seeds(read["seq"], k, w):
            matches = table.get(seed_hash, [])
            for target_id, target_pos, target_rev in (
                matches if len(matches) <= max_occ else []
            ):
                y = pos + k - 1 if rev == target_rev else len(read["seq"]) - 1 - pos
                groups[read["read_id"], target_id, rev != target_rev].append(
                    (target_pos + k - 1, y)
                )
    return {key: tuple(sorted(anchors)) for key, anchors in groups.items()}


@cache
def scores(
    anchors: tuple, k: int = 15, max_gap: int = 5000, lookback: int = 50
) -> tuple[list, list]:
    f, pred = [], []
    for i, (x, y) in enumerate(anchors):
        transitions = []
        for j in range(max(0, i - lookback), i):
            dx, dy = x - anchors[j][0], y - anchors[j][1]
            if 1 <= dx <= max_gap and 1 <= dy <= max_gap:
                d = abs(dx - dy)
                transitions.append(
                    (
                        f[j]
                        + 100 * min(dx, dy, k)
                        - (k * d + 50 * (d.bit_length() - 1) if d else 0),
                        j,
                    )
                )
        best, j = max(transitions, default=(0, None))
        f.append(max(best, 100 * k))
        pred.append(j if best > 100 * k else None)
    return f, pred


def chains(
    f: list, pred: list, min_anchors: int = 3, min_score: int = 40
) -> list[tuple[list[int], int]]:
    """Return the ascending anchor indices and s1 score of each chain that meets the thresholds."""
    visited, valid_chains = set(), []
    for end in sorted(range(len(f)), key=lambda i: (f[i], i), reverse=True):
        indices, i = [], end
        while i is not None and i not in visited:
            visited.add(i)
            indices.append(i)
            i = pred[i]
        score = f[end] - (0 if i is None else f[i])
        if len(indices) >= min_anchors and score >= 100 * min_score:
            valid_chains.append((indices[::-1], score // 100))
    return valid_chains


def candidates(
    reads: list[dict], targets: list[dict], k: int = 15, w: int = 10, max_occ: int = 100
) -> list[dict]:
    read_by_id = {r["read_id"]: r for r in reads}
    target_by_id = {t["target_id"]: t for t in targets}
    hits = []
    for (read_id, target_id, rev), anchors in group_anchors(
        reads, targets, k, w, max_occ
    ).items():
        read, target = read_by_id[read_id], target_by_id[target_id]
        for indices, s1 in chains(*scores(anchors, k)):
            path, qlen = [anchors[i] for i in indices], len(read["seq"])
            steps = [(b[0] - a[0], b[1] - a[1]) for a, b in pairwise(path)]
            a, b = path[0][1] - k + 1, path[-1][1] + 1
            qstart, qend = (qlen - b, qlen - a) if rev else (a, b)
            n_seeds = sum(
                qstart <= pos <= qend - k for pos, _, _ in seeds(read["seq"], k, w)
            )
            hits.append(
                {
                    "read_id": read_id,
                    "sample": read.get("sample"),
                    "qname": read["name"],
                    "qlen": qlen,
                    "qstart": qstart,
                    "qend": qend,
                    "strand": "-" if rev else "+",
                    "target_id": target_id,
                    "tname": target["name"],
                    "tlen": len(target["seq"]),
                    "tstart": path[0][0] - k + 1,
                    "tend": path[-1][0] + 1,
                    "matchlen": k + sum(min(dx, dy, k) for dx, dy in steps),
                    "maplen": k + sum(max(dx, dy) for dx, dy in steps),
                    "cm": len(path),
                    "path": path,
                    "s1": s1,
                    "n_seeds": n_seeds,
                    "dv": round(math.log(n_seeds / len(path)) / k, 4),
                    "shard_id": target.get("shard_id"),
                }
            )
    return hits


def rank_key(hit: dict) -> tuple:
    return -hit["s1"], *itemgetter(
        "tname", "strand", "tstart", "qstart", "tend", "qend", "target_id"
    )(hit)


def mark_primary_hits(hits: list[dict]) -> list[dict]:
    """Return one query's hits in rank order, adding rank, parent, parent_s1, tp, s2 and mapq."""

    def overlaps(a: dict, b: dict) -> bool:
        min_span = min(a["qend"] - a["qstart"], b["qend"] - b["qstart"])
        return min(a["qend"], b["qend"]) - max(a["qstart"], b["qstart"]) >= min_span / 2

    ranked = [
        {**hit, "rank": rank, "mapq": 0}
        for rank, hit in enumerate(sorted(hits, key=rank_key), 1)
    ]
    primaries = []
    for hit in ranked:
        parent = next((primary for primary in primaries if overlaps(primary, hit)), hit)
        hit.update(
            parent=parent["rank"],
            parent_s1=parent["s1"],
            tp="P" if parent is hit else "S",
            s2=None,
        )
        if parent is hit:
            primaries.append(hit)
        parent["s2"] = 0 if parent is hit else max(parent["s2"], hit["s1"])
    for hit in primaries:
        raw_mapq = (
            40
            * (1 - hit["s2"] / hit["s1"])
            * min(1, hit["cm"] / 10)
            * math.log(hit["s1"])
        )
        hit["mapq"] = min(max(math.floor(raw_mapq), 0), 60)
    return ranked


def map_reads(
    reads: list[dict], targets: list[dict], k: int = 15, w: int = 10, max_occ: int = 100
) -> list[dict]:
    reported = []
    for hits in group_rows(
        candidates(reads, targets, k, w, max_occ), "read_id"
    ).values():
        ranked = mark_primary_hits(hits)
        reported += [hit for hit in ranked if hit["tp"] == "P"]
        reported += [
            hit
            for hit in ranked
            if hit["tp"] == "S" and 100 * hit["s1"] >= 80 * hit["parent_s1"]
        ][:5]
    return reported


def map_reads_per_shard(reads: list[dict], targets: list[dict]) -> list[dict]:
    return [
        hit
        for shard in group_rows(targets, "shard_id").values()
        for hit in map_reads(reads, shard)
    ]


@cache
def revision_chains(old: str, new: str) -> list[tuple[bool, list[tuple[int, int]]]]:
    """Return the strand and anchors of each chain mapping `old` to `new`, highest score first."""
    scored = []
    for (_, _, rev), anchors in group_anchors(
        [{"read_id": 0, "seq": old}], [{"target_id": 0, "seq": new}]
    ).items():
        scored += [
            (-s1, rev, indices[-1], [anchors[i] for i in indices])
            for indices, s1 in chains(*scores(anchors))
        ]
    return [(rev, path) for _, rev, _, path in sorted(scored)]


def lift_over_hits(
    hits: Iterable[dict], targets: list[dict], changes: list[dict]
) -> list[dict]:
    old_targets = {target["target_id"]: target for target in targets}
    new_targets, rows = dict(old_targets), []
    for change in sorted(changes, key=itemgetter("changed_at", "change_id")):
        if change["op"] == "delete":
            new_targets.pop(change["target_id"], None)
        if change["op"] == "upsert" and None not in itemgetter(
            "name", "shard_id", "seq"
        )(change):
            new_targets[change["target_id"]] = change
    for hit in hits:
        target, status, locus = new_targets.get(hit["target_id"]), "lost", None
        if target is None:
            status = "withdrawn"
        elif target["seq"] == old_targets[hit["target_id"]]["seq"]:
            status = "unchanged"
            locus = (hit["strand"], hit["tstart"], hit["tend"])
        else:
            for rev, path in reversed(
                revision_chains(old_targets[hit["target_id"]]["seq"], target["seq"])
            ):
                a, b = (
                    (hit["tlen"] - hit["tend"], hit["tlen"] - hit["tstart"])
                    if rev
                    else (hit["tstart"], hit["tend"])
                )
                if len(shifts := [x - y for x, y in path if a + 14 <= y < b]) >= 3:
                    strand = "+-"[(hit["strand"] == "-") != rev]
                    status = "lifted"
                    locus = (
                        strand,
                        max(a + shifts[0], 0),
                        min(b + shifts[-1], len(target["seq"])),
                    )
        values = (
            (target["name"], len(target["seq"]), target["shard_id"], *locus)
            if locus
            else [None] * 6
        )
        columns = (
            "new_tname",
            "new_tlen",
            "new_shard_id",
            "new_strand",
            "new_tstart",
            "new_tend",
        )
        rows.append(
            {**hit, "status": status, **dict(zip(columns, values, strict=True))}
        )
    return rows


def format_paf_line(hit: dict) -> str:
    columns = "qname qlen qstart qend strand tname tlen tstart tend matchlen maplen mapq".split()
    fields = [re.split("[\t\r\n]", str(hit[name]))[0] for name in columns]
    tags = {
        "tp": "tp:A:{}",
        "cm": "cm:i:{}",
        "s1": "s1:i:{}",
        "s2": "s2:i:{}",
        "dv": "dv:f:{:.4f}",
    }
    return "\t".join(
        fields
        + [
            fmt.format(hit[name])
            for name, fmt in tags.items()
            if hit.get(name) is not None
        ]
    )


def edit_distance(left: str, right: str) -> int:
    """Compute edit distance over the full DP matrix, row by row. Non-ACGT characters never match."""
    columns = np.arange(len(right) + 1)
    right_bases = np.array(list(right.translate(_UPPER)), str)
    row = columns
    for i, base in enumerate(left.translate(_UPPER), 1):
        diagonal = row[:-1] + ((right_bases != base) | (base not in "ACGT"))
        row = (
            np.minimum.accumulate(
                np.append(i, np.minimum(diagonal, row[1:] + 1)) - columns
            )
            + columns
        )
    return int(row[-1])


def is_match(left: str, right: str) -> bool:
    return left.upper() == right.upper() and left in "ACGTacgt"


def alignment_table(
    query: str, target: str, floor: float = -math.inf
) -> dict[tuple[int, int], dict[str, float]]:
    """Return the best score per prefix pair and final operation (M, D or I), pruning cells below `floor`."""
    table = {(0, 0): {"M": 0, "D": -math.inf, "I": -math.inf}}
    unreachable = dict.fromkeys("MDI", -math.inf)
    active_cols = [0]
    for i in range(len(query) + 1):
        j, last_col, active_cols = active_cols[0], active_cols[-1], []
        while j <= len(target) and (j <= last_col + 1 or active_cols[-1:] == [j - 1]):
            diagonal, left, above = (
                table.get(cell, unreachable)
                for cell in ((i - 1, j - 1), (i, j - 1), (i - 1, j))
            )
            cell = table.get((i, j)) or {
                "M": max(diagonal.values())
                + (1 if i and j and is_match(query[i - 1], target[j - 1]) else -2),
                "D": max(max(left.values()) - 3, left["D"] - 1),
                "I": max(max(above.values()) - 3, above["I"] - 1),
            }
            if max(cell.values()) >= floor:
                table[i, j] = cell
                active_cols.append(j)
            j += 1
        if not active_cols:
            break
    return table


def best_extension(query: str, target: str) -> tuple[int, int]:
    table = alignment_table(query, target, floor=-30)
    return min(table, key=lambda cell: (-max(table[cell].values()), cell))


@cache
def best_columns(query: str, target: str) -> str:
    """Return the optimal global alignment, with '=' for a match and 'X', 'D' and 'I' for edits."""
    table, i, j, op, ops = (
        alignment_table(query, target),
        len(query),
        len(target),
        "M",
        [],
    )
    while i or j:
        op_scores = {
            state: score + 2 * (state == op != "M")
            for state, score in table[i, j].items()
        }
        op = max("MDI", key=op_scores.get)
        i, j = i - (op != "D"), j - (op != "I")
        ops.append(op if op != "M" else "X="[is_match(query[i], target[j])])
    return "".join(reversed(ops))


def extend_hit(hit: dict, read: str, target: str, k: int = 15) -> dict:
    """Extend a hit from `candidates`, adding its alignment coordinates, CIGAR and edit count."""
    normalized = re.sub("[^ACGTacgt]", "N", read).upper()
    query = reverse_complement(normalized) if hit["strand"] == "-" else normalized
    bounds = [
        (hit["path"][0][0] + 1 - k, hit["path"][0][1] + 1 - k),
        *((x + 1, y + 1) for x, y in hit["path"]),
    ]
    (x, y), (x_end, y_end) = bounds[0], bounds[-1]
    left = best_extension(query[:y][::-1], target[:x][::-1])
    right = best_extension(query[y_end:], target[x_end:])
    bounds = [(x - left[1], y - left[0]), *bounds, (x_end + right[1], y_end + right[0])]
    ops = "".join(
        best_columns(query[a[1] : b[1]], target[a[0] : b[0]])
        for a, b in pairwise(bounds)
    )
    span = sorted(
        len(query) - y if hit["strand"] == "-" else y
        for _, y in (bounds[0], bounds[-1])
    )
    return {
        **hit,
        "aln_qstart": span[0],
        "aln_qend": span[1],
        "aln_tstart": bounds[0][0],
        "aln_tend": bounds[-1][0],
        "cigar": "".join(
            f"{len(run)}{run[0]}"
            for run in re.findall("M+|D+|I+", re.sub("[=X]", "M", ops))
        ),
        "n_edits": len(ops) - ops.count("="),
    }


def assemble_contigs(reads: list[dict], overlaps: list[dict]) -> list[dict]:
    """Assemble contigs by traversing reciprocal best overlaps. A read end is a (read_id, is_tail) pair."""
    bases = {
        read["read_id"]: re.sub("[^ACGTacgt]", "N", read["seq"] or "").upper()
        for read in reads
    }
    contained, edges = set(), defaultdict(list)
    for hit in overlaps:
        a = hit["read_a"]
        b = hit["read_b"]
        rev = hit["strand"] == "-"
        a_left, a_right = (hit["qstart"], len(bases[a]) - hit["qend"])[
            :: -1 if rev else 1
        ]
        b_left = hit["tstart"]
        b_right = len(bases[b]) - hit["tend"]
        if hit["s1"] < 200 or min(a_left, b_left) > 100 or min(a_right, b_right) > 100:
            continue
        if b_left <= a_left and b_right <= a_right:
            contained.add(b)
        elif a_left <= b_left and a_right <= b_right:
            contained.add(a)
        elif a_right < b_right:
            edges[a, not rev].append((-hit["s1"], (b, False), b_right - a_right))
            edges[b, False].append((-hit["s1"], (a, not rev), a_left - b_left))
        else:
            edges[a, rev].append((-hit["s1"], (b, True), b_left - a_left))
            edges[b, True].append((-hit["s1"], (a, rev), a_right - b_right))
    valid = {
        end: [edge for edge in adj if contained.isdisjoint((end[0], edge[1][0]))]
        for end, adj in edges.items()
    }
    best_edges = {end: min(adj)[1:] for end, adj in valid.items() if adj}
    links = {
        end: edge for end, edge in best_edges.items() if best_edges[edge[0]][0] == end
    }
    for read_id, component in connected_components(
        bases, ((end[0], edge[0][0]) for end, edge in links.items())
    ).items():
        if read_id == min(component) and all(
            (node, tail) in links for node in component for tail in (False, True)
        ):
            other_end, _ = links.pop(
                min((read_id, False), (read_id, True), key=links.get)
            )
            del links[other_end]

    contigs = []
    for first, is_tail in links:
        if (first, not is_tail) not in links:
            seq, n_reads, end = (
                bases[first] if is_tail else reverse_complement(bases[first]),
                1,
                (first, is_tail),
            )
            while end in links:
                (read_id, is_reverse), overhang = links[end]
                seq += (
                    reverse_complement(bases[read_id]) if is_reverse else bases[read_id]
                )[-overhang:]
                n_reads, end = n_reads + 1, (read_id, not is_reverse)
            if first < end[0]:
                contigs.append({"contig_id": first, "n_reads": n_reads, "seq": seq})
    return contigs


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, set[int]]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def estimate_abundance(hits: list[dict], iterations: int = 20) -> list[dict]:
    result = []
    for sample, sample_hits in group_rows(hits, "sample").items():
        queries = [
            {
                hit["target_id"]
                for hit in group
                if 100 * hit["s1"] >= 80 * max(other["s1"] for other in group)
            }
            for group in group_rows(sample_hits, "query_id").values()
        ]
        n_queries = Counter(target for targets in queries for target in targets)
        weight = dict.fromkeys(n_queries, 1.0)
        for _ in range(iterations):
            expected_counts = Counter()
            for targets in queries:
                expected_counts.update(
                    {
                        target: weight[target] / sum(map(weight.get, targets))
                        for target in targets
                    }
                )
            weight = expected_counts
        result += [
            {
                "sample": sample,
                "target_id": t,
                "n_queries": n,
                "expected": weight[t],
                "share": weight[t] / len(queries),
            }
            for t, n in n_queries.items()
        ]
    return result


def gunzip(content: bytes | None) -> bytes | None:
    decompressed = b"" if content else None
    while content:
        decompressor = zlib.decompressobj(31)
        try:
            decompressed += decompressor.decompress(content)
        except zlib.error:
            return None
        if not decompressor.eof:
            return None
        content = decompressor.unused_data
    return decompressed


def decode_lines(content: bytes) -> list[str]:
    return [line.decode(errors="replace") for line in content.splitlines()]


def detect_file_format(path: str) -> str | None:
    if path.removesuffix(".gz").endswith((".fa", ".fasta", ".fna")):
        return "fasta"
    return "fastq" if path.endswith((".fastq", ".fq", ".gz")) else None


def read_file_bytes(file: dict) -> bytes | None:
    return gunzip(file["content"]) if file["path"].endswith(".gz") else file["content"]


def parse_file_records(file: dict) -> list[dict]:
    """Parse the valid FASTA or FASTQ records from an uploaded file."""
    file_format = detect_file_format(file["path"])
    lines = decode_lines(read_file_bytes(file) or b"")
    records = {}
    if file_format == "fastq":
        for record_no in range(len(lines) // 4):
            header, seq, _, qual = lines[4 * record_no : 4 * record_no + 4]
            if header.startswith("@"):
                records[record_no] = header, seq, qual
    if file_format == "fasta":
        header_indices = [i for i, line in enumerate(lines) if line.startswith(">")]
        for record_no, (start, end) in enumerate(
            pairwise([*header_indices, len(lines)])
        ):
            records[record_no] = lines[start], "".join(lines[start + 1 : end]), None
    return [
        {
            "file_id": file["file_id"],
            "record_no": record_no,
            "format": file_format,
            "name": header[1:].partition(" ")[0],
            "description": header.partition(" ")[2] if " " in header else None,
            "seq": seq,
            "qual": qual,
        }
        for record_no, (header, seq, qual) in records.items()
    ]
