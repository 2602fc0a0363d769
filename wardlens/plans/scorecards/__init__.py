"""Care and safety scorecards, and an overall scorecard that combines all five datasets."""
