"""Integrity checks for saved models. Missing artifacts raise an error and are never refitted."""

from collections.abc import Sequence

from reelsift.sources.store import Snapshot


class IncompleteModelError(ValueError):
    """Raised when a model directory has missing or corrupt artifacts."""


def require_complete_model(
    snapshot: Snapshot, tables: Sequence[str], metadata_keys: Sequence[str]
) -> None:
    """Raise `IncompleteModelError` unless the snapshot has all `metadata_keys` and all `tables` are intact."""
    invalid_artifacts = [name for name in metadata_keys if name not in snapshot.notes]
    invalid_artifacts += [name for name in tables if not snapshot.is_intact(name)]
    if invalid_artifacts:
        raise IncompleteModelError(
            f"{snapshot.root} holds no complete model; missing or damaged: {', '.join(invalid_artifacts)}"
        )
