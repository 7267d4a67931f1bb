"""Versioned and staged writes that replace an output only after the new data is fully written.

Data from earlier runs is never deleted, so in-flight reads of an old version can finish and a bad
rebuild can be rolled back. Retention and cleanup are left to the storage owner.
"""

import json
import uuid
from collections.abc import Callable, Mapping
from contextlib import suppress
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import SparkSession

from zonelab.sources.files import Folder

RETIRED_FOLDER = "_retired"


class Version(NamedTuple):
    """A committed version of an output, with its data path and the writer's metadata (``note``)."""

    number: int
    path: str
    published_at: datetime
    note: dict


class VersionedOutput:
    """An output stored as immutable version folders. The latest commit points to the current one.

    Each commit is a small file created atomically, so an interrupted run leaves the output entirely
    at either the old version or the new one. Data files are never renamed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def current(self) -> Version | None:
        """Return the latest version, or ``None`` if nothing has been published."""
        commits = self._commits()
        return self._read(commits[-1]) if commits else None

    def history(self) -> list[Version]:
        """Return all versions, oldest first."""
        return [self._read(commit) for commit in self._commits()]

    def publish(self, write_fn: Callable[[str], Mapping]) -> Version:
        """Write a new version and commit it as the current one.

        ``write_fn`` writes to the given path and returns the version's metadata. If it fails, its
        partial output is discarded and the current version is unchanged.
        """
        with self._folder.draft("versions") as name:
            metadata = write_fn(f"{self._folder.path}/{name}")
        return self._commit(name, metadata)

    def numbered(self, number: int) -> Version:
        """Return version ``number``, raising if it does not exist or its files were deleted."""
        if f"{number:010d}.json" not in self._commits():
            raise ValueError(f"{self._folder.path} has no version {number}")
        version = self._read(f"{number:010d}.json")
        if not self._folder.exists(self._name_of(version)):
            raise FileNotFoundError(
                f"Version {number} has been deleted: {version.path}"
            )
        return version

    def restore(self, number: int) -> Version:
        """Commit a new version that points to the files of an earlier one."""
        target_version = self.numbered(number)
        return self._commit(self._name_of(target_version), target_version.note)

    def _name_of(self, version: Version) -> str:
        return version.path.removeprefix(f"{self._folder.path}/")

    def _commits(self) -> list[str]:
        return [
            name for name in self._folder.entries("_commits") if name.endswith(".json")
        ]

    def _read(self, commit: str) -> Version:
        record = json.loads(self._folder.read_text(f"_commits/{commit}"))
        path = f"{self._folder.path}/{record['folder']}"
        published_at = record["published_at"]
        number = int(commit.removesuffix(".json"))
        return Version(
            number, path, datetime.fromisoformat(published_at), record["note"]
        )

    def _commit(self, name: str, metadata: Mapping) -> Version:
        """Commit with the next version number, retrying if a concurrent writer claims it first."""
        record = {
            "folder": name,
            "published_at": datetime.now(UTC).isoformat(),
            "note": metadata,
        }
        while True:
            latest = self.current()
            commit = f"{latest.number + 1 if latest else 1:010d}.json"
            with suppress(FileExistsError):
                self._folder.create_text(f"_commits/{commit}", json.dumps(record))
                return self._read(commit)


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Return the data path of an output's current version, or ``path`` if it is unversioned.

    A plain folder that is between the two renames of a swap resolves to its backup.
    """
    if not Folder(spark, path).exists(""):
        return _PlainFolder(spark, path).leaving_path() or path
    version = VersionedOutput(spark, path).current()
    return version.path if version else path


def replace_folder(
    spark: SparkSession,
    path: str,
    write_fn: Callable[[str], None],
    *,
    keep_others: bool = False,
) -> None:
    """Call ``write_fn`` on a staging folder next to ``path``, then swap that folder into place.

    Use this for outputs that other tools read directly by path. With ``keep_others``, only the
    staged subfolders are replaced. Replaced data is moved to the sibling ``_retired`` folder. If
    the write or a rename fails, any changes are rolled back. If the process is killed between two
    renames, the next run performs the rollback. Concurrent writers are not supported.
    """
    folder = _PlainFolder(spark, path)
    try:
        with folder.parent.scratch() as staging_dir:
            write_fn(f"{folder.parent.path}/{staging_dir}")
            folder.settle()
            folder.switch(staging_dir, keep_others)
    finally:
        folder.settle()
    spark.catalog.refreshByPath(path)


class _PlainFolder:
    """An unversioned folder that is replaced by a series of renames, with a rollback journal.

    The journal records whether each part (a subfolder or the whole folder) existed before the swap.
    """

    def __init__(self, spark: SparkSession, path: str):
        parent_path, separator, self._name = path.rstrip("/").rpartition("/")
        self.parent = Folder(spark, parent_path or separator or ".")
        self._notes = f"{RETIRED_FOLDER}/{self._name}.switching"

    def leaving_path(self) -> str | None:
        """Return the backup path of a pending swap, or ``None`` if no swap is pending."""
        swap_ids = self.parent.entries(self._notes)
        return f"{self.parent.path}/{self._retired(swap_ids[0])}" if swap_ids else None

    def switch(self, staging_dir: str, keep_others: bool) -> None:
        """Swap in the staging folder, or each of its subfolders if ``keep_others`` is set."""
        if not self.parent.exists(self._name):
            return self._move(staging_dir, self._name)
        parts = (
            [f"/{name}" for name in self.parent.entries(staging_dir)]
            if keep_others
            else [""]
        )
        swap_id = uuid.uuid4().hex
        journal = {p: self.parent.exists(self._name + p) for p in parts}
        self.parent.create_text(f"{self._notes}/{swap_id}", json.dumps(journal))
        for part, existed in journal.items():
            if existed:
                self._move(self._name + part, self._retired(swap_id) + part)
            self._move(staging_dir + part, self._name + part)

    def settle(self) -> None:
        """Archive each pending swap's journal, first rolling the swap back if it is incomplete."""
        exists = self.parent.exists
        for swap_id in self.parent.entries(self._notes):
            journal = json.loads(self.parent.read_text(f"{self._notes}/{swap_id}"))
            backup_dir = self._retired(swap_id)
            backed_up = {part for part in journal if exists(backup_dir + part)}
            swapped_in = [
                p
                for p in journal
                if exists(self._name + p) and (p in backed_up or not journal[p])
            ]
            if len(swapped_in) < len(journal):
                for part in swapped_in:
                    self._move(self._name + part, f"{backup_dir}-undone{part}")
                for part in backed_up:
                    self._move(backup_dir + part, self._name + part)
            self._move(f"{self._notes}/{swap_id}", f"{backup_dir}.json")

    def _retired(self, swap_id: str) -> str:
        return f"{RETIRED_FOLDER}/{self._name}-{swap_id}"

    def _move(self, source: str, target: str) -> None:
        self.parent.move(source, target, replace=False)
