"""Default timestamps for the named queries, fixed so that runs are reproducible."""

from datetime import UTC, datetime

# Sensor data is read as of this time.
SENSOR_TIME = datetime(2025, 3, 12, 15, tzinfo=UTC)

# Stored forecasts, predictions and the registry are read as of a day earlier.
MODEL_TIME = datetime(2025, 3, 11, 15, tzinfo=UTC)

# The last forecast run checked for alerts as of MODEL_TIME.
ALERT_CURSOR = datetime(2025, 3, 11, 12, 55, tzinfo=UTC)

# The first scoring run scheduled after MODEL_TIME.
FIRST_MISSED_RUN = datetime(2025, 3, 11, 18, tzinfo=UTC)
