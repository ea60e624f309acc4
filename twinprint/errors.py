"""Exceptions for errors that a user can fix, as opposed to bugs."""

from collections.abc import Sequence


class InputError(ValueError):
    """An input table or a setting is invalid for the job."""


class MissingModelsError(InputError):
    """Fitting is disabled and some requested models are missing from the model store."""

    def __init__(self, table_counts: Sequence[int], folder: str):
        self.table_counts = tuple(table_counts)
        counts_text = ", ".join(map(str, table_counts))
        super().__init__(
            f"No stored model for {counts_text} hash tables in {folder}; allow fitting once"
        )
