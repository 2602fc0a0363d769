"""Transform raw datasets into the published hospital, readmission and state tables."""
