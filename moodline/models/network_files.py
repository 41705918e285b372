"""Save and load a network's fixed-size weights as a single file."""

from __future__ import annotations

import io
from collections.abc import Mapping

import numpy as np
from numpy.typing import ArrayLike

from moodline.sources.files import Location

NETWORK_FILE = "network.npz"


def write_arrays(version_dir: Location, **arrays: ArrayLike) -> None:
    """Write the named arrays to a model version directory."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    (version_dir / NETWORK_FILE).write_bytes(buffer.getvalue())


def read_arrays(version_dir: Location) -> Mapping[str, np.ndarray]:
    """Read the named arrays from a model version directory."""
    return np.load(io.BytesIO((version_dir / NETWORK_FILE).read_bytes()))
