"""Statistical models of hospitals, trained and scored in Spark on the full dataset."""
