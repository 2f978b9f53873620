"""pathframe: GPS trajectory analytics as composable Spark DataFrame operators.

Clean raw taxi fixes, cut them into trajectories at status changes, derive
geodesic step distance, speed and time-of-day features, scale them, assemble
length-capped sequences and score or train recurrent driver classifiers, all
as ``DataFrame -> DataFrame`` functions that Catalyst plans and Spark runs.
"""

__version__ = "0.1.0"
