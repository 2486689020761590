"""Mirror a table as plain partitioned Parquet at a stable path."""

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from editpulse.sources.folders import Folder, OwnedFolder


class PlainTableMirror:
    """A directory tree that contains only a table's current rows.

    Changed partitions are staged in ``work_dir`` and swapped in with two renames each. Replaced
    partitions are moved there rather than deleted. The next update completes an interrupted one.
    """

    def __init__(self, spark: SparkSession, path: str, work_dir: str) -> None:
        self.path = path
        self._folder = Folder(spark, path)
        self._work = Folder(spark, work_dir)

    def exists(self) -> bool:
        """Return whether the mirror has been created."""
        return self._folder.exists()

    def read(self, schema: StructType) -> DataFrame:
        """Read the mirror as plain Parquet, as an external reader would."""
        return self._folder.spark.read.schema(schema).parquet(self.path)

    def update(
        self, df: DataFrame, partition_by: str, fingerprints: Mapping[str, str] | None
    ) -> None:
        """Rewrite partitions whose fingerprints changed since the last update, or all if none are given."""
        last_manifest = self._work.last_name("*.json")
        previous = (
            json.loads(self._work.read_text(last_manifest)) if last_manifest else {}
        )
        existing_dirs = {
            name.partition("=")[2]: name for name in self._folder.create().names()
        }
        unchanged_keys = {
            key
            for key, value in (fingerprints or {}).items()
            if previous.get(key) == value
        }
        unchanged_keys &= existing_dirs.keys()
        if unchanged_keys:
            df = df.filter(~col(partition_by).cast("string").isin(*unchanged_keys))

        retired_dir = self._work / f"retired-{uuid.uuid4().hex}"
        with OwnedFolder(df.sparkSession, self._work.path, "draft") as staging_dir:
            df.write.parquet(staging_dir.path, partitionBy=partition_by)
            new_dirs = {
                name
                for name in staging_dir.names()
                if name.startswith(f"{partition_by}=")
            }
            stale_dirs = {
                name
                for key, name in existing_dirs.items()
                if key and key not in unchanged_keys
            }
            for name in sorted(new_dirs | stale_dirs):
                if name in stale_dirs:
                    self._folder.move(name, f"{retired_dir.create().path}/{name}")
                if name in new_dirs:
                    staging_dir.move(name, f"{self.path}/{name}")
        next_version = int(last_manifest.partition(".")[0]) + 1 if last_manifest else 1
        self._work.write_text(
            f"{next_version:012d}.json", json.dumps(fingerprints or {})
        )

    def unused_folders(self) -> list[str]:
        """List the directories that hold replaced partitions."""
        names = self._work.names()
        return [
            f"{self._work.path}/{name}" for name in names if name.startswith("retired-")
        ]
