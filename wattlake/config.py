"""Constants and defaults shared by the jobs.

Values that define results (type lists, temperatures, interval rules) are
stated here once, in their natural order, so every job uses the same ones.
"""

from __future__ import annotations

from dataclasses import dataclass

# Key columns of every per-activity table.
ATHLETE = "athlete_id"
ACTIVITY = "activity_id"
RIDE_KEYS = (ATHLETE, ACTIVITY)

# Message kinds merged into an activity summary, in merge order (later wins).
SUMMARY_MESSAGES = ("session", "file_id", "unknown_79")

# Activity types counted as cycling (exact, case-sensitive).
CYCLING_TYPES = (
    "Road Bike", "Bike", "COMMUTE", "GRAVEL", "Bike Commute", "Gravel Bike", "MTB", "ROAD",
    "Bike Indoor",
)

# Outdoor activity types whose missing temperature is taken from the start month.
OUTDOOR_TYPES = (
    "Run", "Hike", "Road Bike", "Bike Commute", "Ski", "XC Classic Ski", "Walk", "Bike",
    "Backcountry Ski", "Gravel Bike", "MTB",
)

# Indoor activity types whose temperature is set to the room value.
INDOOR_TYPES = ("Cardio", "HIIT", "Strength", "Yoga", "Bike Indoor", "Climb Indoor")

# Device makers that only record indoor (virtual or trainer) rides.
INDOOR_MAKERS = ("zwift", "trainer_road")

# Typical outdoor temperature (°C) per start month, January to December.
MONTHLY_TEMPERATURE = (-3, -3, 1, 5, 11, 15, 18, 16, 11, 7, 1, -3)

INDOOR_TEMPERATURE = 20
UNKNOWN_TYPE_TEMPERATURE = 10

DEFAULT_FTP = 250
DEFAULT_THHR = 170
DEFAULT_LOAD = 10.0

# Work detection: smoothed power at or above this share of FTP is work.
WORK_RATIO = 0.7999999999999
SMOOTH_HALF_WIDTH = 2          # centred 5-row mean
MAX_BRIDGED_REST = 15          # rest runs of at most this many rows become work

# Heart-rate zone upper edges as shares of threshold heart rate; z5 ends at 250 bpm.
ZONE_EDGES = (0.68, 0.83, 0.94, 1.05)
ZONE_CEILING = 250.0
# Heart rate used for every row of a file without a heart-rate channel, as a share of THHR.
NO_HR_SHARE = 0.54999
MISSING_HR = 135.0

NP_WINDOW = 30                 # rows in the normalized-power rolling mean
DECOUPLING_MIN_HALF = 30       # halves shorter than this give decoupling 0

# Interval rules, in priority order: label, intensity (mean power / FTP), duration (s),
# next block duration (s), cadence (rpm); all bounds inclusive.
INTERVAL_RULES = (
    ("Tabata_Micro", (1.20, 1.70), (15, 45), (10, 40), (73, 250)),
    ("VO2_Micro_Intervals", (1.06, 1.19999), (15, 60), (10, 60), (70, 250)),
    ("Strength_Low_Cadence", (0.80, 1.20), (60, 1200), (60, 99999), (0, 72)),
    ("Long_climbs", (0.82, 0.94999), (1000, 10800), (30, 99999), (0, 88)),
    ("Sprint_Interval", (1.71, 10.0), (4, 12), (0, 99999), (0, 250)),
    ("Anaerobic_Capacity", (1.21, 3.0), (13, 300), (45, 99999), (0, 250)),
    ("VO2_Max_Short", (1.06, 1.20999), (61, 179), (0, 99999), (73, 250)),
    ("VO2_Max_Long", (1.06, 1.20), (180, 480), (0, 99999), (73, 250)),
    ("Threshold", (0.95, 1.05999), (120, 3600), (0, 99999), (0, 250)),
    ("Sweet_Spot", (0.85, 0.94999), (120, 7200), (0, 99999), (0, 250)),
    ("Tempo", (0.76, 0.84999), (120, 7200), (0, 99999), (0, 250)),
    ("Z2_Decoupling_Block", (0.55, 0.75999), (2400, 99999), (0, 99999), (60, 250)),
    ("Z2_Endurance", (0.55, 0.75999), (0, 2399), (0, 99999), (60, 250)),
    ("Anaerobic_Surge", (1.21, 3.0), (0, 300), (0, 99999), (0, 250)),
    ("VO2_Surge", (1.06, 1.20999), (0, 119), (0, 99999), (0, 250)),
    ("Threshold_Surge", (0.95, 1.05999), (0, 119), (0, 99999), (0, 250)),
    ("Sweet_Spot_Surge", (0.85, 0.94999), (0, 119), (0, 99999), (0, 250)),
    ("Tempo_Surge", (0.76, 0.84999), (0, 119), (0, 99999), (0, 250)),
)

# Labels by intensity alone when no rule matches, tried in order: (label, low, high).
# The first band is open above and excludes its low bound (intensity > 1.20); the others
# are inclusive ranges. Anything left, a NULL intensity included, is Z1/coasting.
FALLBACK_LABELS = (
    ("Anaerobic (Unclassified)", 1.20, None),
    ("VO2 Max (Unclassified)", 1.06, 1.20),
    ("Threshold/SS (Unclassified)", 0.88, 1.05),
    ("Tempo (Unclassified)", 0.76, 0.87),
    ("Z2 (Unclassified)", 0.55, 0.75999),
)
COAST_LABEL = "Z1/Coast (Unclassified)"

# Model targets and the interval labels behind them.
DECOUPLING_LABEL = "Z2_Decoupling_Block"
RACE_EF_LABELS = ("Threshold", "Tempo", "Sweet_Spot")

# Half-lives in days of the fitness (CTL) and fatigue (ATL) averages, and of the
# label and cross-training load features.
CTL_HALFLIFE = 42
ATL_HALFLIFE = 7
FEATURE_HALFLIVES = (7, 28, 42)


def all_labels() -> tuple[str, ...]:
    """Every label the classifier can give, rules first, then fallbacks."""
    return tuple(r[0] for r in INTERVAL_RULES) + tuple(f[0] for f in FALLBACK_LABELS) + (COAST_LABEL,)


@dataclass(frozen=True)
class ForestParams:
    """Random-forest settings of the trainers."""

    trees: int = 500
    seed: int = 42
    max_depth: int = 30          # the deepest tree MLlib grows
    max_bins: int = 256
    folds: int = 5
