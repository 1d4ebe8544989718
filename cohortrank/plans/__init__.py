"""Composed jobs: the scoring run, its reports and the release run."""
