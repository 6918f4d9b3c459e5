"""Training, persistence and scoring for click models and their baselines."""
