"""Map reads as they stream in from the sequencer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strandline.operators.index import SeedIndex
from strandline.plans.mapping import HIT_SCHEMA, Mapper
from strandline.settings import DEFAULT_OPTIONS, MappingOptions
from strandline.sources.parts import PartTable
from strandline.streaming.feeds import start_foreach_batch


def map_read_stream(
    reads: DataFrame,
    index: SeedIndex,
    table: PartTable,
    keep: Sequence[str] = (),
    options: MappingOptions = DEFAULT_OPTIONS,
    interval: str | None = None,
) -> StreamingQuery:
    """Map a stream of reads against the full `index` and append the hits to `table`. Query them with `table.read()`.

    The read columns listed in `keep` are passed through to each hit. Reads are mapped independently, so the
    job is stateless and batch boundaries do not affect the results.
    """
    mapper = Mapper(index, options)
    schema = StructType(
        [*reads.select("read_id", *keep).schema, *StructType.fromDDL(HIT_SCHEMA)]
    )
    table.create(schema)

    def map_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has(batch_id):
            table.add(batch_id, mapper.hits(batch_df, keep).select(*schema.names))

    return start_foreach_batch(reads, table.path, map_batch, interval)
