"""Toxicity scoring with weak supervision (Ratner et al., 2016).

Lexicons and patterns act as labelling functions that vote on every document (``voters``); additional
lexicons are mined from any available labels (``mining``). A generative model learns the voters'
accuracies and correlations (``label_model``). A linear classifier is then trained on its posteriors
(``classifier``).
"""
