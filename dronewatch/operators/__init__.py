"""DataFrame -> DataFrame operators of the drone-report system."""
