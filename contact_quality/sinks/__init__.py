"""Writers for stages, evidence files and reports."""

from contact_quality.sinks.files import (
    read_headed_csv,
    write_headed_csv,
    write_single_csv,
    write_stage,
)
from contact_quality.sinks.fs import is_complete, move_aside, path_exists
from contact_quality.sinks.stages import StageStore

__all__ = [
    "StageStore",
    "is_complete",
    "move_aside",
    "path_exists",
    "read_headed_csv",
    "write_headed_csv",
    "write_single_csv",
    "write_stage",
]
