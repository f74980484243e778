"""Short-video retention: predict whether a viewer returns on the day after the log ends."""
