"""Where the layers live: namespaces, table names and storage locations.

Tables are external Parquet tables registered in the session catalog, one
namespace per layer (``<prefix>_bronze``, ``<prefix>_silver``,
``<prefix>_gold``). Explicit locations let a rerun in a fresh session
overwrite the same files instead of failing on an existing managed folder.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Lakehouse:
    """Storage root and naming of one deployment of the pipeline."""

    root: str
    prefix: str = "retail"
    fmt: str = "parquet"

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.namespace(layer)}.{table}"

    def location(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def stream_checkpoint(self, query: str) -> str:
        """Checkpoint folder of a streaming query, kept beside the tables it feeds."""
        return f"{self.root}/_checkpoints/{query}"

    def scratch(self, purpose: str) -> str:
        """A folder for intermediate files of one job (lineage cuts, staged inputs)."""
        return f"{self.root}/_work/{purpose}"

    @classmethod
    def for_source(cls, spark: SparkSession, source: str, job: str = "shared",
                   prefix: str = "retail") -> "Lakehouse":
        """A lakehouse under the session's warehouse folder for one job over one raw source.

        Two sources or jobs never share tables: the namespace prefix and the folder
        carry the job's name and a short tag derived from the source location.
        """
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        base = re.sub(r"[^0-9a-zA-Z]+", "_", source.rstrip("/").rsplit("/", 1)[-1]).strip("_")
        digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:8]
        tag = f"{base}_{digest}".lower()
        return cls(root=f"{warehouse}/storepulse/{tag}/{job}", prefix=f"{prefix}_{tag}_{job}")


def create_layers(spark: SparkSession, lake: Lakehouse, layers=LAYERS) -> None:
    """Create each layer's namespace if it is missing."""
    for layer in layers:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {lake.namespace(layer)}")


def reset_layer_table(spark: SparkSession, lake: Lakehouse, layer: str, table: str) -> str:
    """Create the layer's namespace if needed and drop the table's catalog entry.

    The next overwrite of the table then starts from a clean definition (schema
    and partitioning) while its files are replaced by the write itself.
    Returns the table's qualified name.
    """
    create_layers(spark, lake, (layer,))
    name = lake.name(layer, table)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return name
