"""Default timestamps, which schedulers override. Jobs never read the wall clock, so runs are reproducible."""

from datetime import datetime

from headgate.ml.examples import HORIZON

# The daily run is scheduled at 06:00 UTC.
RUN_TIME = datetime(2024, 1, 31, 6)

# The latest cutoff whose churn labels are complete as of RUN_TIME.
CUTOFF = RUN_TIME - HORIZON
