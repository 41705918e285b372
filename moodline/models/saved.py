"""Load a saved word-vector model, detecting its type automatically."""

from __future__ import annotations

from moodline.models.network_files import NETWORK_FILE
from moodline.models.pooled import PooledModel
from moodline.models.recurrent import RecurrentModel
from moodline.sources.files import Location
from moodline.sources.stored import VersionedOutput


def load_review_model(root: Location) -> PooledModel | RecurrentModel:
    """Load the latest model version from ``root``."""
    is_recurrent = (VersionedOutput(root).latest() / NETWORK_FILE).exists()
    return RecurrentModel.load(root) if is_recurrent else PooledModel.load(root)
