"""Query plans: DataFrame-in, DataFrame-out reports over the activity and retail tables."""
