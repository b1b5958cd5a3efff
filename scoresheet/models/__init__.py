"""Iterative and machine learning jobs: player strength, win graph analysis and prediction."""
