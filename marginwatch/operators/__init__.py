"""Table-level operators: DataFrame -> DataFrame functions planned by Catalyst."""
