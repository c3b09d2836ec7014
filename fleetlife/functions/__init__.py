"""Column expressions shared by the jobs."""

from fleetlife.functions.columns import (
    asymmetric_penalty,
    clip_upper,
    finite,
    is_missing,
    is_nonfinite,
    rul_range,
    seeded_hash,
)

__all__ = [
    "asymmetric_penalty",
    "clip_upper",
    "finite",
    "is_missing",
    "is_nonfinite",
    "rul_range",
    "seeded_hash",
]
