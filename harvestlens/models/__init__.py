"""Training, scoring, explanation and evaluation of tree ensembles."""
