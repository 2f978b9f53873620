"""Column names and orders shared by all operators.

The feature order is part of the stored-model format: a model's input
weights are laid out for exactly this order.
"""

# The nine model inputs, in the order the input weights expect them.
FEATURES = (
    "longitude",
    "latitude",
    "status",
    "distance",
    "speed",
    "total_distance",
    "average_speed",
    "sin_time",
    "cos_time",
)

# The six min-max scaled features, in the order of stored scaler bounds.
SCALED = (
    "longitude",
    "latitude",
    "distance",
    "speed",
    "total_distance",
    "average_speed",
)

# Point ordering inside a (plate, date) group: time, then the position and
# status as tie-breakers, so that rows tying on all of them are identical.
POINT_ORDER = ("time", "longitude", "latitude", "status")

ENTITY = "plate"
DAY_KEY = ("plate", "date")
TRAJECTORY_KEY = ("plate", "date", "run")
POINT_KEY = ("plate", "date", "run", "step")
