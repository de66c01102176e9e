"""Job configuration and defaults."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from typing import Self

# Maps source IDs to the province IDs in the national list, where the two differ.
PROVINCE_RECODING = {2: 38, 3: 36}


@dataclass(frozen=True)
class Settings:
    """Configuration shared by all jobs. Each job reads only the fields it needs."""

    # Extraction: 1-based index of the HTML table to extract, and the inclusive range of source IDs.
    table_index: int = 2
    source_range: tuple[int, int] | None = None

    # Cleaning: mapping from source ID to province ID.
    province_recoding: Mapping[int, int] = field(default_factory=PROVINCE_RECODING.copy)

    # Profiling: top-N limits for the rankings and chart series.
    top_provinces: int = 10
    top_regencies: int = 5
    chart_bars: int = 10

    # Clustering: k is `override_k` if set, else the elbow point between `min_k` and `max_k`, else `fallback_k`.
    min_k: int = 2
    max_k: int = 8
    override_k: int | None = None
    fallback_k: int = 3
    curve_shape: str = "convex"
    curve_direction: str = "decreasing"
    starts: int = 10
    seed: int = 42

    # Scoring: the exact silhouette score takes quadratic time. The linear-time estimate is opt-in.
    estimate_silhouette: bool = False

    # Loading: regency ID = province_id * id_multiplier + regency_no.
    id_multiplier: int = 1000

    # Streaming: maximum number of input files per micro-batch. Defaults to all new files.
    files_per_batch: int | None = None

    def __post_init__(self) -> None:
        for name in ("min_k", "override_k", "fallback_k", "starts", "id_multiplier"):
            value = getattr(self, name)
            if value is not None and value < 1:
                raise ValueError(f"{name} must be at least 1, not {value}")
        if self.max_k < self.min_k:
            raise ValueError(f"max_k ({self.max_k}) is below min_k ({self.min_k})")

    @property
    def k_range(self) -> range:
        return range(self.min_k, self.max_k + 1)

    @classmethod
    def from_toml(cls, text: str) -> Self:
        """Parse settings from a TOML string whose top-level keys are the field names."""
        config = tomllib.loads(text)
        if unknown_keys := config.keys() - {setting.name for setting in fields(cls)}:
            raise ValueError(f"unknown settings: {', '.join(sorted(unknown_keys))}")
        if "source_range" in config:
            config["source_range"] = tuple(config["source_range"])
        if "province_recoding" in config:
            config["province_recoding"] = {
                int(old_id): new_id
                for old_id, new_id in config["province_recoding"].items()
            }
        return cls(**config)


DEFAULTS = Settings()
