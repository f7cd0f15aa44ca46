"""Model fitting: logistic baseline, calibration, benchmark learners."""
