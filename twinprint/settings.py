"""Default settings shared by all jobs."""

# Number of bits in a fingerprint.
FINGERPRINT_WIDTH = 2048

# Default parameter grid: similarity thresholds and number of MinHash values per molecule.
THRESHOLDS = (0.80, 0.90, 0.95)
TABLE_COUNTS = (16, 32, 64)

# Minimum Tanimoto similarity (inclusive) for two molecules to count as near replicas.
REPLICA_THRESHOLD = min(THRESHOLDS)

# Default fraction of the input to sample in a run.
DATA_FRACTION = 0.15

# Maximum number of molecules that can be requested for an evaluation sample.
SAMPLE_LIMIT = 50_000

SEED = 42
