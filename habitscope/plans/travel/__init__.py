"""Travel purchase propensity: predict whether a traveller's next order will be premium."""
