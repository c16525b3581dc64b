"""Compact index that stores precomputed vectors in about a quarter of the space, for I/O-bound scans."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.schemas import FILTER_COLUMNS
from dockcast.search.vectors import pack
from dockcast.sources.tables import TableSpec
from dockcast.sources.workspace import Store

COMPACT_INDEX = TableSpec(
    "compact_index", {"id": "string", **FILTER_COLUMNS, "embedding": "binary"}, ("id",)
)


def store_compact_index(store: Store, documents: DataFrame) -> DataFrame:
    """Overwrite the compact index with the documents' metadata and packed vectors, and read it back.

    The result can be searched with :func:`dockcast.search.exact.nearest` like any other document DataFrame.
    """

    @F.arrow_udf("binary")
    def pack_embeddings(embeddings: pa.Array) -> pa.Array:
        return pack(embeddings)

    table = store.table(COMPACT_INDEX)
    table.replace(documents.withColumn("embedding", pack_embeddings("embedding")))
    return table.read()
