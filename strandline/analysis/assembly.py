"""De novo assembly of reads into draft contigs using mutual best overlaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.functions.dna import count_bases, reverse_complement
from strandline.operators.components import connected_components
from strandline.runtime import materialize, write_out


def assemble_reads(
    reads: DataFrame, overlaps: DataFrame, min_score: int = 200, max_overhang: int = 100
) -> DataFrame:
    """Assemble one contig per path of reads. Returns `contig_id` (the smaller terminal read id), `n_reads` and `seq`.

    Uses the `overlaps` from `find_read_overlaps` that score at least `min_score` and have an overhang of at most
    `max_overhang` bases on both sides. Contained reads are dropped. Each remaining read end selects its best overlap,
    and mutual best overlaps become edges; cycles are broken at their smallest pair of read ids. A contig is its first
    read followed by the bases each subsequent read adds, uppercased and with non-ACGT characters replaced by N.
    """
    edges = materialize(
        _find_mutual_best_overlaps(
            _find_dovetail_overlaps(reads, overlaps, min_score, max_overhang)
        )
    )
    acyclic_edges = materialize(_break_cycles(edges))
    bases = F.upper(F.regexp_replace("seq", "[^ACGTacgt]", "N"))
    oriented_bases = F.when(
        F.col("place.reversed"), reverse_complement(bases)
    ).otherwise(bases)
    added_bases = F.right(
        oriented_bases, F.expr("int(nvl(place.n_added, length(seq)))")
    ).alias("bases")
    return (
        _traverse_paths(acyclic_edges)
        .groupBy("visit.read_id")
        .agg(
            F.expr(
                "min(struct(origin.read_id AS contig_id, distance, visit.reversed, n_added)) AS place"
            )
        )
        .join(reads, "read_id")
        .groupBy("place.contig_id")
        .agg(
            F.count("*").alias("n_reads"),
            F.array_join(
                F.sort_array(
                    F.collect_list(F.struct("place.distance", added_bases))
                ).bases,
                "",
            ).alias("seq"),
        )
    )


def _find_dovetail_overlaps(
    reads: DataFrame, overlaps: DataFrame, min_score: int, max_overhang: int
) -> DataFrame:
    """Return each dovetail overlap in both directions, with its read ends (`at_tail`) and the bases `partner` adds."""
    read_lengths = reads.select("read_id", count_bases("seq"))
    valid_overlaps = materialize(
        overlaps.filter(F.col("s1") >= min_score)
        .join(read_lengths.toDF("read_a", "qlen"), "read_a")
        .join(read_lengths.toDF("read_b", "tlen"), "read_b")
        .selectExpr(
            "read_a",
            "read_b",
            "s1",
            "strand = '-' AS flipped",
            "if(strand = '+', qstart, qlen - qend) AS a_left",
            "if(strand = '+', qlen - qend, qstart) AS a_right",
            "tstart AS b_left",
            "tlen - tend AS b_right",
        )
        .filter(
            f"greatest(least(a_left, b_left), least(a_right, b_right)) <= {max_overhang}"
        )
    )
    contained_read_sql = """CASE WHEN b_left <= a_left AND b_right <= a_right THEN read_b
                    WHEN a_left <= b_left AND a_right <= b_right THEN read_a END"""
    contained_reads = valid_overlaps.selectExpr(contained_read_sql).dropna().distinct()
    return (
        valid_overlaps.join(contained_reads.toDF("read_a"), "read_a", "anti")
        .join(contained_reads.toDF("read_b"), "read_b", "anti")
        .selectExpr("*", "a_left > b_left AS a_first")
        .selectExpr(
            "s1",
            """stack(2,
                 read_a, a_first != flipped, read_b, NOT a_first, greatest(b_left - a_left, b_right - a_right),
                 read_b, NOT a_first, read_a, a_first != flipped, greatest(a_left - b_left, a_right - b_right)
               ) AS (read_id, at_tail, partner, at_partner_tail, n_added)""",
        )
    )


def _find_mutual_best_overlaps(dovetail_overlaps: DataFrame) -> DataFrame:
    best_overlaps = (
        dovetail_overlaps.groupBy("read_id", "at_tail")
        .agg(
            F.expr(
                "min(struct(-s1 AS demerit, partner, at_partner_tail, n_added)) AS pick"
            )
        )
        .select(
            "read_id", "at_tail", "pick.partner", "pick.at_partner_tail", "pick.n_added"
        )
    )
    return best_overlaps.join(
        best_overlaps.selectExpr("partner AS read_id", "read_id AS partner"),
        ["read_id", "partner"],
        "semi",
    )


def _break_cycles(edges: DataFrame) -> DataFrame:
    """Remove the smallest edge from each cycle, i.e. each connected component whose nodes all have degree 2."""
    by_read = edges.groupBy(F.expr("read_id AS node"))
    nodes = by_read.agg(F.count("*").alias("degree"), F.min("partner").alias("partner"))
    edges_to_remove = (
        nodes.join(
            connected_components(
                edges.filter("read_id < partner").select("read_id", "partner")
            ),
            "node",
        )
        .groupBy("component")
        .agg(
            F.min("degree").alias("degree"),
            F.expr("min(struct(node, partner)) AS link"),
        )
        .filter("degree = 2")
        .selectExpr(
            "stack(2, link.node, link.partner, link.partner, link.node) AS (read_id, partner)"
        )
    )
    return edges.join(edges_to_remove, ["read_id", "partner"], "anti")


def _traverse_paths(edges: DataFrame) -> DataFrame:
    """Traverse each path from both ends, returning every `visit` to a read with its `origin` and `distance` from it.

    Uses pointer jumping: each pass doubles how far back a visit points, so a path of n reads takes log n passes.
    """
    predecessors = edges.selectExpr(
        "struct(partner AS read_id, at_partner_tail AS reversed) AS visit",
        "struct(read_id, NOT at_tail AS reversed) AS origin",
        "1L AS distance",
        "n_added",
        "false AS done",
    )
    start_nodes = predecessors.selectExpr("origin AS visit").join(
        predecessors, "visit", "anti"
    )
    visits = write_out(
        predecessors.union(
            start_nodes.selectExpr("visit", "visit", "0L", "NULL", "true")
        )
    )
    while visits.filter("NOT done").count():
        ancestors = visits.selectExpr(
            "visit AS origin", "origin AS further", "distance AS more", "done"
        )
        joined = visits.drop("done").join(ancestors, "origin")
        visits = write_out(
            joined.selectExpr(
                "visit",
                "further AS origin",
                "distance + more AS distance",
                "n_added",
                "done",
            )
        )
    return visits
