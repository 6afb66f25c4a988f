"""Plain Parquet directories at stable paths, for consumers that don't use this library.

New data is written to a staging directory and then renamed into place, so a published directory never contains
partial or superseded data. The path is briefly absent between the two renames; if the job stops at that point,
publish again. The previous contents are archived.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanloom.storage.files import HadoopFileStore

PUBLISHED = "published"
UNPUBLISHED = "_unpublished"


class Publication:
    """Manages the directories under ``PUBLISHED``. An optional version marker shows whether each is up to date."""

    def __init__(self, files: HadoopFileStore):
        self._files = files

    def path(self, name: str) -> str:
        return self._files.locate(f"{PUBLISHED}/{name}")

    def holds(self, name: str, version: int) -> bool:
        return self._files.exists(f"{PUBLISHED}/{name}/{_marker_file_name(version)}")

    def draft(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> str:
        """Write the DataFrame to a staging directory and return the path to pass to ``release``."""
        staging_path = f"{UNPUBLISHED}/draft-{uuid.uuid4().hex}"
        df.write.parquet(
            self._files.locate(staging_path), partitionBy=list(partition_by) or None
        )
        if version is not None:
            self._files.publish_json(f"{staging_path}/{_marker_file_name(version)}", {})
        return staging_path

    def release(self, name: str, staging_path: str) -> None:
        """Replace the named directory with the staged data, archiving any previous contents."""
        self._files.make_folder(PUBLISHED)
        if self._files.exists(f"{PUBLISHED}/{name}"):
            self._files.publish(
                f"{PUBLISHED}/{name}", f"{UNPUBLISHED}/{name}-{uuid.uuid4().hex}"
            )
        self._files.publish(staging_path, f"{PUBLISHED}/{name}")

    def unused_folders(self) -> list[str]:
        """List archived and orphaned staging directories. Call only while no publish is in progress."""
        return [
            self._files.locate(f"{UNPUBLISHED}/{name}")
            for name in self._files.names_in(UNPUBLISHED)
        ]


def _marker_file_name(version: int) -> str:
    """Return the version marker's file name. The leading underscore makes Parquet readers skip it."""
    return f"_EDITION_{version}"
