"""Step validation shared by the pipelines."""

from collections.abc import Collection, Sequence


def check_steps(requested_steps: Collection[str], valid_steps: Sequence[str]) -> None:
    """Raise ``ValueError`` for unknown step names, so a typo fails before any step runs."""
    if unknown := sorted(set(requested_steps) - set(valid_steps)):
        raise ValueError(
            f"unknown steps {unknown}; choose from {', '.join(valid_steps)}"
        )
