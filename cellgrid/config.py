"""Job parameters and the input contract for raw readings."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Positions are differentiated into velocity and acceleration; forces are
# combined into a magnitude.
POSITION_CHANNELS = ("x", "y", "z")
FORCE_CHANNELS = ("fx", "fy", "fz")

# Columns every cleaned reading must carry, and their types.
READINGS_CONTRACT = T.StructType(
    [
        T.StructField("time", T.TimestampType(), False),
        T.StructField("run_uuid", T.LongType(), False),
        T.StructField("field", T.StringType(), False),
        T.StructField("robot_id", T.LongType(), False),
        T.StructField("value", T.DoubleType(), False),
        T.StructField("sensor_type", T.StringType(), True),
    ]
)

# Features of one grid row, in the order they are stored.
FEATURE_COLUMNS = (
    "x", "y", "z", "fx", "fy", "fz",
    "vx", "vy", "vz", "ax", "ay", "az",
    "f", "v", "a",
)


@dataclass(frozen=True)
class TelemetryConfig:
    """Parameters of the cell job.

    ``bin_us`` is the resampling width in microseconds (10 ms by default).
    ``chunk_us`` is the time span in which a series is cut for window work: a
    long series (a soak test can hold a large share of all rows) is spread
    over many tasks, one per chunk, instead of sitting in one task.
    """

    channels: tuple[str, ...] = ("x", "y", "z", "fx", "fy", "fz")
    robots: tuple[int, ...] = (1, 2)
    aliases: dict[str, str] = field(default_factory=lambda: {"sensorType": "sensor_type"})
    bin_us: int = 10_000
    chunk_us: int = 60_000_000
    required: tuple[str, ...] = ("time", "run_uuid", "field", "robot_id", "value")

    def __hash__(self) -> int:
        return hash((self.channels, self.robots, tuple(sorted(self.aliases.items())),
                     self.bin_us, self.chunk_us, self.required))

    def with_channels(self, *channels: str) -> "TelemetryConfig":
        return TelemetryConfig(channels=tuple(channels), robots=self.robots,
                               aliases=dict(self.aliases), bin_us=self.bin_us,
                               chunk_us=self.chunk_us, required=self.required)

    @property
    def extra_channels(self) -> tuple[str, ...]:
        """Configured channels that are resampled but not turned into features."""
        known = set(POSITION_CHANNELS) | set(FORCE_CHANNELS)
        return tuple(c for c in self.channels if c not in known)


DEFAULT_CONFIG = TelemetryConfig()
