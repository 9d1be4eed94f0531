"""Represents sequences as tables of tiles, so that no single row has to hold a whole chromosome.

A sequence table is either whole, with a `seq` column, or tiled. A tile row contains its `bases`, their offset
`tile_start`, the total `seq_len`, and the sequence's other columns. Tiles can have any length as long as they are
contiguous and non-overlapping. Every sequence, even an empty one, has exactly one tile starting at 0.

Seeding, indexing, mapping and alignment accept either schema and produce the same results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandline.functions.dna import count_bases, split_into_tiles

TILE_COLUMNS = ("seq_len", "tile_start", "bases")
TILE_SCHEMA = "seq_len bigint, tile_start bigint, bases string"

# Width of stored tiles. Spark reads Parquet in batches of 4,096 rows, so this caps a batch at 64 MB.
STORED_TILE_BASES = 1 << 14


def is_tiled(sequences: DataFrame) -> bool:
    """Return whether the rows are tiles rather than whole sequences."""
    return "tile_start" in sequences.columns


def get_base_columns(sequences: DataFrame) -> tuple[str, ...]:
    """Return the columns that hold the sequence data in this table's schema."""
    return TILE_COLUMNS if is_tiled(sequences) else ("seq",)


def sequence_length(sequences: DataFrame) -> Column:
    """Return the length of each row's sequence, or 0 for null."""
    return F.col("seq_len") if is_tiled(sequences) else count_bases("seq")


def length_upper_bound(sequences: DataFrame) -> Column:
    """Return an upper bound on each row's sequence length without counting characters. It is exact for ASCII."""
    return F.col("seq_len") if is_tiled(sequences) else F.octet_length("seq")


def to_sequence_metadata(sequences: DataFrame) -> DataFrame:
    """Return one row per sequence, with `seq_len` in place of its bases."""
    if is_tiled(sequences):
        return sequences.filter("tile_start = 0").drop("tile_start", "bases")
    return sequences.withColumn("seq_len", count_bases("seq")).drop("seq")


def cut_tiles(sequences: DataFrame, width: int = STORED_TILE_BASES) -> DataFrame:
    """Split sequences or tiles at every multiple of `width`, without a shuffle. A null sequence is treated as empty."""
    if not is_tiled(sequences):
        single_tile_columns = {
            "seq_len": count_bases("seq"),
            "tile_start": F.expr("0L"),
            "bases": F.expr("nvl(seq, '')"),
        }
        sequences = sequences.withColumns(single_tile_columns).drop("seq")
    first_width_sql = f"int({width} - tile_start % {width})"
    split_parts = F.concat(
        F.expr(f"array(left(bases, {first_width_sql}))"),
        split_into_tiles(F.expr(f"substr(bases, {first_width_sql} + 1)"), width),
    )
    parts = F.when(
        F.expr(f"octet_length(bases) <= {first_width_sql}"), F.array("bases")
    ).otherwise(split_parts)
    part_start_sql = (
        f"greatest(tile_start, tile_start - tile_start % {width} + _part_no * {width}L)"
    )
    return (
        sequences.select("*", F.posexplode_outer(parts).alias("_part_no", "_part"))
        .withColumns({"tile_start": F.expr(part_start_sql), "bases": F.col("_part")})
        .drop("_part_no", "_part")
    )


def tile_slice_sql(start: str, end: str) -> str:
    """Return SQL that slices a tile's bases to the range [`start`, `end`) in sequence coordinates."""
    prefix_sql = f"left(bases, least({end} - tile_start, octet_length(bases)))"
    return f"substr({prefix_sql}, greatest({start} - tile_start, 0) + 1)"


def concat_bases_sql(condition: str = "true") -> str:
    """Return a SQL aggregate that concatenates the `bases` of a group's tiles in `tile_start` order."""
    return f"array_join(sort_array(collect_list(struct(tile_start, bases)) FILTER (WHERE {condition})).bases, '')"
